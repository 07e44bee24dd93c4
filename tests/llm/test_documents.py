"""Document operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import language_model
from ledgerflow.llm.exact_dedup import exact_dedup
from ledgerflow.llm.language_id import learn_languages, predict_language
from ledgerflow.llm.language_model import score_texts
from ledgerflow.llm.line_dedup import remove_repeated_lines
from ledgerflow.llm.near_duplicates import bands, near_duplicate_groups, parity_bits
from ledgerflow.llm.packing import best_fit_decreasing, pack_documents
from ledgerflow.llm.sentence_pieces import PieceTable, decode_ids, encode_texts
from ledgerflow.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, n long, keep_id string, component string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts() -> list[tuple[int, str | None]]:
    """Invented words: copies, near copies, shared passages, an empty, a NULL and a long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    near = [t.replace(" ", " x", 1) for t in base[:15]]
    passage = " ".join(words[:60])
    odd = [
        None, "", "  ", "\n\n", "VERGİSİ. İ. vergi̇si̇!", "It's 12  o'clock,\t\tTABS \n and <|endoftext|> in it", "…“quoted” 日本語 🙂 ͸",
        "Long " * 3000 + "tail", passage, f"Own line\n{passage}\nlast line", f"{passage}\n{passage}",
    ]
    return list(enumerate([*base, *near, base[0].upper(), base[3], *odd]))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "k", "c") for i, t in texts()], SCHEMA).repartition(3)


def test_exact_copies(docs):
    groups: dict[bytes, list[int]] = {}
    for i, t in texts():
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup(docs).collect()} == want


def test_long_copies_that_differ_late_stay_apart(spark):
    long = "a" * 50_000
    rows = [(1, long + "x"), (2, long + "y"), (3, long + "X"), (3, None), (None, long)]
    found = exact_dedup(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id) for r in found} == {(1, 3), (2, 2), (3, 3)}


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts()}
    found = token_counts(docs, vocabulary("byte_bpe_50k.json"), limit=100).collect()
    assert {r.doc_id: r.n_tokens for r in found} == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)


def test_packed_pieces_hold_each_token_once(docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts()}
    found = pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2, size=128).collect()
    by_doc: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert r.start == by_doc.get(r.doc_id, 0)
        by_doc[r.doc_id] = r.start + r.length
    assert by_doc == want
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128


def test_best_fit_takes_the_tightest_window():
    lengths = sorted(np.random.default_rng(1).integers(1, 100, 400).tolist(), reverse=True)
    room, windows = [], []
    for n in lengths:
        fits = [i for i, r in enumerate(room) if r >= n]
        if not fits:
            room.append(100)
            fits = [len(room) - 1]
        best = min(fits, key=lambda i: room[i])
        room[best] -= n
        windows.append(best)
    found, _ = best_fit_decreasing(lengths, 100)
    assert len(set(found)) == len(room)
    filled = np.bincount(found, lengths)
    assert sorted(filled.tolist()) == sorted(100 - r for r in room)


def test_near_duplicate_groups(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in texts()}
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(docs, shingle_words=3, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_sizes_of_similar_sets_share_a_band():
    for percent in (30, 50, 60, 85):
        for size in range(1, 200):
            own = set(bands(size, percent))
            assert all(own & set(bands(smaller, percent)) for smaller in range(-(-size * percent // 100), size))


def test_large_groups_around_the_threshold(spark):
    # Made-up texts: each leaves out a few words of one list, so that about half of all pairs are similar.
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(120)]
    made = [" ".join(w for w, stays in zip(words, rng.random(120) > rng.choice([0.02, 0.05, 0.12]), strict=True) if stays) for _ in range(150)]
    sets = [set(t.split()) for t in made]
    group = list(range(len(sets)))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 88 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = near_duplicate_groups(docs, shingle_words=1, percent=88).collect()
    assert len(set(group)) > 1
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_bit_sketches_differ_in_no_more_places_than_their_sets():
    rng = np.random.default_rng(6)
    for size in (1, 15, 16, 17, 40, 300):
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        other = np.unique(np.concatenate([one[size // 10 :], rng.integers(0, 2**63, size // 4).astype(np.uint64)]))
        small, large = sorted((parity_bits(one), parity_bits(other)), key=len)
        while len(large) > len(small):
            large = large[: len(large) // 2] ^ large[len(large) // 2 :]
        differing = np.unpackbits((small ^ large).view(np.uint8)).sum()
        assert differing <= len(np.setxor1d(one, other))


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = [" ".join(f"w{i}{j}" for j in range(30)) for i in range(2)]
    rows = [
        (1, "\n".join(["start", *passage, "end"])),
        (2, "\n".join(["other", passage[0], "", passage[1], "rest"])),
        (3, passage[0]),  # too short alone
        (4, "\n".join(["same words here"] * 40)),
        (5, None),
        (6, ""),
    ]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1]
    assert found[2].text == "other\nrest"
    assert found[3].text == passage[0]
    assert found[4].text == "\n".join(["same words here"] * 17)  # the first 50 words stay whole
    assert found[5].text is None and found[6].text == ""


def test_repeated_passages_within_lines_go(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [
        (1, f"left {passage} right"), (2, f"first\nother  {passage} more\nlast "), (3, f"{passage} tail"),
        (4, f"x {passage[:-4]} y"), (5, f"a {passage.replace('w', 'v')} b {passage.replace('w', 'v')} c"),
    ]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "first\nother more\nlast ", 3: "tail", 4: rows[3][1], 5: rows[4][1].split(" b ")[0] + " b c"}


def test_pieces_equal_the_library_and_decode(docs):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = decode_ids(encode_texts(docs, model), model).collect()
    assert {r.doc_id: r.ids for r in found} == {i: library.encode(t or "") for i, t in texts()}
    assert all(r.decoded == (r.text or "") for r in found)


def test_id_sequences_without_ids_decode():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = PieceTable(file.read(), unigram=False)
    some = table.encode(["a word", "é ☃"])
    rows = pa.array([None, [], some[0], None, some[1], []], pa.list_(pa.int32()))
    assert table.decode(rows) == [None, "", "a word", None, "é ☃", ""]
    assert table.decode(rows.slice(3, 2)) == [None, "é ☃"]
    assert table.decode(rows.slice(0, 2)) == [None, ""]


def test_viterbi_takes_the_best_path():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        table = PieceTable(file.read(), unigram=True)
    score = dict(zip(table.piece_ids.tolist(), table.scores.tolist(), strict=True))
    word = "▁token"
    best = [0.0] + [-np.inf] * len(word)
    by_piece = {table.bytes_of[i].as_py().decode(): s for i, s in score.items()}
    for end in range(1, len(word) + 1):
        for start in range(end):
            best[end] = max(best[end], best[start] + by_piece.get(word[start:end].replace("▁", " "), -np.inf))
    assert sum(score[i] for i in table.encode(["token"])[0].tolist()) == best[-1]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ach"]}
    rows = [(i, lang, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))) for i in range(200) for lang in syllables]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "aa", "12 34 !"), (902, None, "")], "doc_id long, lang string, text string")
    network = learn_languages(table.where("doc_id % 4 != 0"))
    found = predict_language(table, network).where("doc_id % 4 = 0 or doc_id >= 900").collect()
    labelled = [r for r in found if r.doc_id < 900]
    assert sum(r.lang_pred == r.lang for r in labelled) >= 0.95 * len(labelled)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert predict_language(table, learn_languages(table.limit(0))).first().lang_pred == "und"
    named = table.selectExpr("doc_id", "repeat(text, 3000) AS text", "doc_id AS score", "lang AS lang_pred").where("doc_id < 2")
    again = predict_language(named.union(named), network)
    assert again.columns == ["doc_id", "text", "lang_pred", "score"] and again.count() == 8 and again.where("score between 0.0 and 1.0").count() == 8
    assert predict_language(table.limit(0), network).count() == 0


def test_model_beats_word_shares_on_held_out_text(spark):
    rng = random.Random(3)
    follow = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text():
        out = ["a"]
        while len(out) < 80:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    rows = [(i, text()) for i in range(200)] + [(300, None), (301, "neverseen a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, docs.doc_id % 10 != 0).collect()}
    held_out = [found[i] for i in range(0, 200, 10)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert (found[300].n_tokens, found[300].n_known) == (1, 1)
    assert found[301].n_tokens == 3 and all(r.score <= 0 for r in found.values())


def test_a_text_scores_the_same_in_any_position(spark):
    docs = spark.createDataFrame([(i, ("a b", "b a")[i % 2]) for i in range(40)], "doc_id long, text string").repartition(3)
    assert len({(r.text, round(r.score, 9)) for r in score_texts(docs, docs.doc_id >= 0).join(docs, "doc_id").collect()}) == 2


def test_scores_do_not_depend_on_how_the_filter_is_read(docs, monkeypatch):
    def scores() -> list[tuple]:
        return sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in score_texts(docs, docs.doc_id % 3 != 0).collect())

    monkeypatch.setattr(language_model, "TOKENS_PER_SEGMENT", 1000)
    whole = scores()
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(language_model, "CHUNK_CHARS", 5000)
    assert scores() == whole


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "four three two one")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, docs.doc_id == 1).collect()}
    assert found[2] > found[3] + 1


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup(none).count() == near_duplicate_groups(none).count() == remove_repeated_lines(none).count() == 0
    assert token_counts(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert pack_documents(none, vocabulary("word_bpe_49k.json"), end_id=2).count() == 0
    assert score_texts(none, none.doc_id > 0).count() == 0
