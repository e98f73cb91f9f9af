-- The stream-kept complete orders equal the batch rebuild.
<<complete_orders>>
