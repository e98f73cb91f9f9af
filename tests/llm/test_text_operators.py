"""Text operators against the tokenizer libraries, brute force, round trips and held-out accuracy.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages, pack
from ovenline.llm import language as language_module
from ovenline.llm.archives import read_archives, write_archives
from ovenline.llm.compression import LEARNED_FROM, judge_quality, learn_rule, measure
from ovenline.llm.exact import digest_columns, digest_groups, drop_exact_duplicates, exact_duplicates, merged_runs
from ovenline.llm.extraction import default_extractor, read_blocks
from ovenline.llm.language import language, train_languages
from ovenline.llm.packing import WordIds, pack_documents, plan, word_ids
from ovenline.llm.pieces import PieceCoder, decode_pieces, encode_checked, encode_pieces
from ovenline.llm.queries import fold, judge_documents
from ovenline.llm.simhash import Ring, drop_near_duplicates, near_duplicates, similar_fingerprints
from ovenline.llm.texts import tokenizer_file
from ovenline.llm.token_counts import PrefixCounter
from ovenline.llm.toxicity import WORD, Composed, ToxicityModel, from_the_end, from_the_start, toxicity, train_toxicity
from ovenline.session import work_dir
from ovenline.sources.tables import read_table

LETTERS = " \n\t  ABcthe.,!'sé漢🙂١2́İß<|>"
SCHEMA = "doc_id long, text string, kept string, digest string, print string, score string"


def random_texts(count: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 40))) for _ in range(count)]
    return [*texts, "", "don't  we'll 's", "a<|endoftext|> b", " " * 33, "word " * 5000]


def frame(spark, texts):
    return spark.createDataFrame([(i, text, *"abcd") for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, copies, near copies and columns named like results."""
    rng = random.Random(5)
    base = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)) for _ in range(8)]
    near = [text.rsplit(" ", 1)[0] + f" end{i}" for text in base[:3] for i in range(25)]
    return frame(spark, [None, "", "   ", None, "one", "ONE", "long text " * 50_000, *base, *base[:4], *near]).cache()


def test_prefix_counts_equal_the_tokenizer():
    path = tokenizer_file("byte_bpe_50k.json")
    counter, library = PrefixCounter(Path(path).read_text()), Tokenizer.from_file(path)
    for text in random_texts(2000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_fitting_prefix_is_the_longest_within_budget():
    counter = PrefixCounter(Path(tokenizer_file("byte_bpe_50k.json")).read_text())
    text = "The quick brown fox\njumps over extraordinarily lazy dogs."
    for budget in range(16):
        end = counter.fitting_prefix(text, budget)
        assert counter.count(text[:end]) <= budget
        following = text[end:].lstrip().split()
        assert not following or counter.count(text[: text.index(following[0], end) + len(following[0])]) > budget
    assert counter.prefix_counts(" extraordinarily")[0] == 0


def test_pieces_equal_the_library_and_decode_back():
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    coder, library = PieceCoder(model), SentencePieceProcessor(model_proto=model)
    for text in random_texts(2000):
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text
        assert coder.decode(ids) == text


def test_piece_columns_round_trip(spark, odd_docs):
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    checked = odd_docs.select("text", encode_pieces(model)("text").alias("ids"), encode_checked(model)("text").alias("e"))
    library = SentencePieceProcessor(model_proto=model)
    for row in checked.select("*", decode_pieces(model)("ids").alias("back")).collect():
        text = row["text"] or ""
        assert row["back"] == text and row["e"]["decodes_back"] and row["e"]["ids"] == row["ids"]
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text)


def test_word_ids_equal_the_tokenizer():
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    texts, library = random_texts(2000), Tokenizer.from_str(definition)
    for text, ids in zip(texts, WordIds(definition)(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("lengths", [[], [1], [8] * 50, [3, 5] * 40, [100, 1, 7, 0, 16], [5] * 31])
def test_plan_holds_every_token_once_without_padding(lengths):
    covered = {}
    for sequence in plan(lengths, 8):
        total = sum(length for _, _, length in sequence)
        assert total <= 8 and total & (total - 1) == 0
        for document, start, length in sequence:
            covered.setdefault(document, []).extend(range(start, start + length))
    assert {d: sorted(places) for d, places in covered.items()} == {
        d: list(range(length)) for d, length in enumerate(lengths) if length
    }


def test_most_rests_are_placed_whole_by_the_solved_combinations():
    rng = random.Random(9)
    lengths = [int(rng.lognormvariate(6, 1.2)) + 1 for _ in range(4000)]
    whole = sum(start % 4096 == 0 and start + length == lengths[document] for sequence in plan(lengths, 4096) for document, start, length in sequence)
    assert whole >= 0.8 * sum(length % 4096 > 0 for length in lengths)


def test_fitting_prefix_cuts_inside_a_long_word():
    path = tokenizer_file("byte_bpe_50k.json")
    counter, library = PrefixCounter(Path(path).read_text()), Tokenizer.from_file(path)
    for text in ("漢字かな交じり文" * 40, "x" * 900 + " end", "a1!b2?" * 99):
        for budget in (0, 1, 7, 50):
            end = counter.fitting_prefix(text, budget)
            assert len(library.encode(text[:end], add_special_tokens=False).ids) <= budget
            assert end or not budget or len(library.encode(text[0]).ids) > budget


def test_packed_pieces_rebuild_every_document(spark, odd_docs):
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    packed = pack_documents(odd_docs, lambda texts: word_ids(definition)(texts), 2, window=64).toPandas()
    rebuilt = {d: b"".join(rows.sort_values("start").ids) for d, rows in packed.groupby("doc_id")}
    rows = odd_docs.collect()
    wanted = zip(rows, WordIds(definition)([row["text"] or "" for row in rows]))
    assert rebuilt == {row["doc_id"]: ids + b"\2\0\0\0" for row, ids in wanted}
    for _, pieces in packed.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]


def test_exact_duplicates_match_grouping_by_text(spark, odd_docs):
    groups: dict[str, list[int]] = {}
    for row in odd_docs.collect():
        groups.setdefault(row["text"] or "", []).append(row["doc_id"])
    found = {row["doc_id"]: row for row in exact_duplicates(odd_docs).collect()}
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = drop_exact_duplicates(odd_docs.union(odd_docs))
    assert left.columns == odd_docs.columns and left.count() == len(groups)


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_runs_merge_over_the_ends_of_batches(spark):
    """Batches of two rows: groups go on from one to the next; a differing check keeps equal digests apart."""
    rows = [(0, b"a", 1, 1, 9), (0, b"a", 1, 1, 7), (0, b"a", 1, 1, None), (0, b"a", 1, 2, 5), (0, b"b", 1, 1, 3), (0, b"b", 1, 1, 2)]
    runs = spark.createDataFrame([(*row, 1) for row in rows], "run int, digest binary, size int, check long, keep_id long, copies long")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = merged_runs(runs.withColumn("copies", F.lit(1).cast("long")).coalesce(1), keep_largest=True).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert [(bytes(r["digest"]), r["check"], r["keep_id"], r["copies"]) for r in found] == [(b"a", 1, 9, 3), (b"a", 2, 5, 1), (b"b", 1, 3, 2)]


def test_near_duplicates_match_comparing_all_pairs(spark, odd_docs):
    docs = [(row["doc_id"], plain_fingerprint(row["text"] or "")) for row in odd_docs.collect()]
    group = {i: i for i, _ in docs}
    for _ in docs:
        for i, a in docs:
            group[i] = min(group[j] for j, b in docs if (a ^ b).bit_count() <= 4)
    found = near_duplicates(odd_docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        i: (f"{a:016x}", group[i]) for i, a in docs
    }
    assert drop_near_duplicates(odd_docs).count() == len(set(group.values()))


def test_archives_give_back_every_payload(spark):
    same = "<p>é\r\n\r\nsame</p>" * 40
    rows = [(1, "http://a/b c", same), (2, None, same), (3, "x", None), (4, "x", ""), (5, "x\r\ny", "short"), (6, "x", "short"), (7, "x", "ab漢" * 5000)]
    pages = spark.createDataFrame(rows, "record_id long, uri string, payload string")
    chunks = read_archives(write_archives(pages, work_dir(spark, "archives"), chunk=1000), chunk=777).toPandas()
    for number, _, payload in rows:
        own = chunks[chunks.record_id == str(number)].sort_values("chunk_no")
        last = own[own.is_last].iloc[0]
        plain = (payload or "").encode()
        assert (last.bytes_so_far, last.digest_so_far) == (len(plain), hashlib.sha256(plain).hexdigest())
        assert (last.record_type, last.refers_to) == (("revisit", "1") if number == 2 else ("response", None))
        assert number == 2 or b"".join(own.chunk) == plain


def test_archives_keep_each_payload_of_a_repeated_id(spark):
    same, other = "same page " * 20, "other page " * 20
    pages = spark.createDataFrame([(1, "x", same), (2, "x", same), (2, "x", other)], "record_id long, uri string, payload string")
    chunks = read_archives(write_archives(pages, work_dir(spark, "archives"))).collect()
    found = sorted((row.record_id, row.record_type, row.refers_to or "", bytes(row.chunk).decode()) for row in chunks)
    assert found == [("1", "response", "", same), ("2", "response", "", other), ("2", "revisit", "1", "")]


def test_equal_payloads_meet_when_a_large_table_has_more_parts_than_runs(spark):
    page = F.concat(F.lit("<p>page "), F.col("id") % 10, F.lit("</p>")).alias("payload")
    pages = spark.range(0, 60, numPartitions=7).select(F.col("id").alias("item_id"), *digest_columns(page))
    found = digest_groups(pages, keep_largest=False, levels=1, fan_in=2).select("item_id", "keep_id", "group_size").collect()
    assert sorted(map(tuple, found)) == [(n, n % 10, 6) for n in range(60)]


def test_quality_keeps_prose_and_rejects_repetition_and_noise(spark):
    rng = random.Random(1)
    prose = " ".join("".join(rng.choice("eeeaaoinsrhldt") for _ in range(rng.randint(1, 9))) for _ in range(400))
    noise = " ".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(20)) for _ in range(200))
    docs = frame(spark, [prose, "same words again " * 300, noise, None, "", "few words", "a b c a b c\na b c\na b c\n\n#"])
    rows = {row["doc_id"]: row for row in judge_quality(docs).collect()}
    assert [rows[i]["kept"] for i in range(7)] == [True, False, False, False, False, False, False]
    assert [rows[6][name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [13, 13, 1, 1, 12]


def test_learned_quality_rejects_encoded_text_of_every_length():
    rng = random.Random(4)
    words = ["".join(rng.choice("the ing er on at re is".split()) for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    prose = [" ".join(rng.choices(words, k=rng.randint(40, 1500))) for _ in range(800)]
    rule = learn_rule(prose[:600])
    assert np.mean(measure(prose[600:], rule).field("in_band").to_pylist()) > 0.97
    for size in (*LEARNED_FROM, 8192, 16384, 65536):
        noise = rng.randbytes(2 * size)
        for text in (noise.hex(), base64.b64encode(noise).decode()):
            for width in (2, 8, 64):
                parted = " ".join(text[at : at + width] for at in range(0, len(text), width))
                assert not measure([parted[: size * 3 // 2]], rule)[0]["in_band"].as_py(), (size, width)


def test_learned_quality_agrees_with_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) == 2)
    judged = judge_documents(spark, folder).where("not base_failed").join(labels, "doc_id")
    kept = {row["quality"]: row["share"] for row in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.5


def test_extractor_takes_the_article_only():
    page = (
        "<html><head><title>t</title><style>p{}</style><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class=cookie>We use cookies.</div><article><h1>A  title</h1><p><b>First &amp; best\n paragraph of text.<br><p>Second one."
        "<div class=comments><p>Nice!</p></div></article><footer>&copy; us</footer>"
    )
    extractor = default_extractor()
    assert extractor.extract(page) == "A title\nFirst & best paragraph of text.\nSecond one."
    assert [extractor.extract(text) for text in ("", "<script>x", "<p", "</artic")] == [""] * 4


@pytest.mark.parametrize("odd", ['<svg class="icon"/>', "<math/>", "<button>Share", "<select><option>One<option>Two"])
def test_text_behind_odd_elements_is_read(odd):
    page = f"<article><h1>A title</h1>{odd}<p>First paragraph of the text.</p><p>Second one.</p></article>"
    assert default_extractor().extract(page) == "A title\nFirst paragraph of the text.\nSecond one."
    assert "Share" not in str(read_blocks("<p>a<button><div>Share</div></button><p>b"))


@pytest.mark.parametrize("start", ["<body>", "", "<div>", "<b>Bold</b> "])
def test_text_after_a_head_without_end_tag_is_read(start):
    head = "<html><head><meta charset=utf-8><title>t</title><noscript><img src=x>no</noscript><style>p{}</style>\n"
    texts = [[block.text for block in read_blocks(page)] for page in (f"{head}{start}Some text<p>More.", f"{head}</head>{start}Some text<p>More.")]
    assert texts[0] == texts[1] and texts[0][-1] == "More." and texts[0][0].endswith("Some text")
    article = "<article><h1>A title</h1><p>First paragraph of the text.</p><p>Second one.</p></article>"
    assert default_extractor().extract(f"{head}<body>{article}") == "A title\nFirst paragraph of the text.\nSecond one."


def made_up(rng: random.Random, parts: str) -> str:
    return " ".join("".join(rng.choice(parts.split()) for _ in range(rng.randint(1, 3))) for _ in range(40))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(2)
    parts = {"aa": "the ing er on", "bb": "ung sch ein keit", "cc": "ción os ar ll"}
    rows = [(i, made_up(rng, parts[lang]), lang) for i, lang in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id % 3 <> 1 or doc_id % 2 = 0"))
    found = docs.select("doc_id", "lang", language(model)("text").alias("l")).collect()
    assert all(row["l"]["lang"] == row["lang"] for row in found if row["doc_id"] < 900)
    assert [tuple(row["l"]) for row in found if row["doc_id"] >= 900] == [("und", 0.0, False)] * 2
    empty = train_languages(docs.limit(0))
    assert docs.select(language(empty)("text")["lang"]).distinct().collect() == [("und",)]


def test_short_texts_stay_and_unknown_scripts_go(spark, sf001):
    known = ["Avec.", "A.", "Y", "Öl", "Él.", "Был 漢字 and"]
    unknown = ["Привет", "漢字かな交じり文", "Καλημέρα κόσμε " * 50, "שלום", "12 !", "", None]
    kept = keep_known_languages(spark, frame(spark, known + unknown), sf001)
    assert {row["text"] for row in kept.collect()} == set(known)


def test_windows_hold_one_language_each(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(400)
    found = keep_known_languages(spark, docs, sf001).cache()
    languages = {row["doc_id"]: row["text_lang"] for row in found.collect()}
    windows = {}
    for row in pack(spark, found, sf001).collect():
        windows.setdefault(row["sequence_id"], set()).add(languages.pop(row["doc_id"], None) if row["start"] == 0 else None)
    assert not languages
    assert len({name for names in windows.values() for name in names if name}) > 1
    assert all(len(names - {None}) <= 1 for names in windows.values())


def test_letters_of_other_scripts_get_the_nearest_language(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat", "en"), ("die katze", "de")] * 20)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = model.predict(["Привет, как дела", "漢字", "Ｈｅｌｌｏ ｗｏｒｌｄ", "the", "1 2"]).to_pylist()
    assert [row["lang"] in ("en", "de") for row in found] == [True] * 4 + [False]
    assert [row["known_script"] for row in found] == [False, False, False, True, False]


def test_long_texts_bundle_like_short_ones(monkeypatch):
    """Parts of any length give the vector of the whole text, which counts every trigram once."""
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab c.İ漢") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    whole = language_module.whole_text_vectors(texts, 64, 3)
    plain = np.zeros_like(whole)
    for row, text in zip(plain, texts):
        letters = re.sub(r" +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} "))
        for gram in zip(letters, letters[1:], letters[2:]):
            if gram[1] != " ":
                vectors = [language_module.letter_vector(ord(c), 64).astype(int) for c in gram]
                row += np.prod([np.roll(v, turn) for v, turn in zip(vectors, (2, 1, 0))], axis=0)
    assert (whole == plain).all()
    for size in (3, 7, 20):
        monkeypatch.setattr(language_module, "PART_BYTES", size)
        assert (language_module.whole_text_vectors(texts, 64, 3) == whole).all()


@pytest.mark.parametrize("most_bits, segments, chain", [(4, 5, 2), (4, 3, 1), (1, 5, 2), (0, 5, 2), (6, 7, 2)])
def test_every_chain_finds_all_similar_fingerprints(spark, most_bits, segments, chain):
    rng = random.Random(most_bits)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for value in list(prints):
        for _ in range(3):
            prints.add(value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, most_bits + 1))))
    assert Ring(most_bits, segments).chain == chain
    frame = spark.createDataFrame([(value - (value >> 63 << 64),) for value in prints], "print long")
    found = {frozenset((row["a"] % 2**64, row["b"] % 2**64)) for row in similar_fingerprints(frame, most_bits, segments).collect()}
    assert found == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= most_bits}


def test_toxicity_learns_insults_and_judges_clauses(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        text = made_up(rng, "the ing er on st ea")
        rows.append((i, f"{text} zorg{rng.choice(['', 'ish', 'er'])} {text}" if i % 3 == 0 else text, int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    model = train_toxicity(docs.drop("toxic"), docs.where("doc_id % 5 <> 0"))
    scores = docs.select("toxic", toxicity(model)("text").alias("s")).collect()
    assert all((row["s"] >= 0.5) == bool(row["toxic"]) for row in scores)
    told = ToxicityModel({"zorg": 1.0})
    direct, plain, denied, reported = map(told.clause_score, (["you", "zorg"], ["a", "zorg"], ["not", "zorg"], ["said", "a", "zorg"]))
    assert direct > plain > denied == reported > 0


def test_threats_need_someone_to_suffer_them():
    """Scores of made-up clauses: targets on both sides, contractions, negation and speech."""
    model = ToxicityModel({"zorg": 1.0})
    score = lambda text: model.clause_score(WORD.findall(text))
    menaces = "i will kill you", "ich werde dich töten", "je vais te tuer", "they hurt him"
    assert {score(text) for text in menaces} == {score("you are a zorg")} == {score("zorg that you are")}
    assert score("you kill it") < 0.2 and score("we don't hurt you") == score("he said i will kill you") == 0
    assert score("he isn't a zorg") == score("he isn’t a zorg") == score("she said you are a zorg") < score("a zorg")


def test_composed_machine_equals_its_parts():
    rng = random.Random(8)

    def parts(machine):
        return [*parts(machine.first), *parts(machine.second)] if isinstance(machine, Composed) else [machine]

    for machine in (from_the_end(), from_the_start()):
        for _ in range(500):
            clause = expected = rng.choices(".ityonqdm", k=rng.randint(0, 12))
            for part in parts(machine):
                expected = part.write(expected)
            assert machine.write(clause) == list(expected)


def test_tokenizer_folder_is_given_by_the_environment():
    assert tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
    assert tokenizer_file("x", "/y") == "/y/x"
