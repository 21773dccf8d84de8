"""Exact deduplication, packing, languages, lines and benchmark passages on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from corpus import overlapping_texts, sentence, with_odd_columns
from tokenizers import Tokenizer

from workforce_analytics.llm import queries
from workforce_analytics.llm.decontaminate import alignment_scores, benchmark_passages
from workforce_analytics.llm.exact_dedup import MAX_DEPTH, directory, exact_duplicates
from workforce_analytics.llm.language_id import Compressors, fit_dictionaries, identify_language
from workforce_analytics.llm.line_dedup import drop_recurring_lines
from workforce_analytics.llm.packing import pack_documents, piece_lengths, write_buckets
from workforce_analytics.llm.word_ids import WordIds

TEXT = "doc_id long, text string"


def ascii_lower(text):
    return (text or "").encode().lower()


def test_exact_groups_match_brute_force(spark):
    rows = overlapping_texts(7) + [(200, "ÉCOLE A"), (201, "École a"), (202, "École A"), (203, "İ"), (204, "i̇"), (205, None)]
    rows += [(300 + i, "Hot Text") for i in range(80)] + [(205, None)]
    groups: dict[bytes, list[int]] = {}
    for d, t in rows:
        groups.setdefault(ascii_lower(t), []).append(d)
    expected = sorted(
        (d, max(groups[ascii_lower(t)]), len(groups[ascii_lower(t)]), hashlib.sha256(ascii_lower(t)).hexdigest()) for d, t in rows
    )
    got = exact_duplicates(with_odd_columns(spark, rows), bucket_entries=10).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    assert exact_duplicates(spark.createDataFrame([], TEXT)).count() == 0


def test_words_give_the_ids_of_the_whole_text():
    definition = open(queries.tokenizer_file()).read()
    words, tokenizer = WordIds(definition), Tokenizer.from_str(definition)
    parts = [*"aZ09éÉßΣςİıſ²½'’\"<|>.,;!-/\\ \t\n\x1f\x85\u00a0\u3000\u200d\ufeff\u0301中한🙂ªǅ", "'s", "'LL", "<|endoftext|>", "don't", "WORLD"]
    chance = random.Random(3)
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 9))) for _ in range(20_000)]
    ids, starts = words.encode(texts)
    for text, begin, end in zip(texts, starts, starts[1:], strict=False):
        assert ids[begin:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_directory_halves_overfull_buckets():
    half = 1 << MAX_DEPTH - 1
    assert directory({0: 3, 1: 3, half: 2}, 100) == [(0, 0, 0), (1, 0, 0), (half, 0, 0)]
    assert directory({0: 3, 1: 3, half: 2}, 6) == [(0, 0, 1), (1, 0, 1), (half, half, 1)]
    assert directory({0: 9, 1: 3, half: 2}, 3) == [(0, 0, MAX_DEPTH), (1, 1, MAX_DEPTH), (half, half, 1)]


def test_pieces_round_trip(spark, tmp_path, sf_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    odd = ["It's 12.50€ — don't!!", "ΟΔΟΣ οδοσ Σ.", "İstanbul «a».", "e\u0301te\u0301 É.", "x" * 3000, "a…b", "<|endoftext|> <|ENDOFTEXT|>", "日本語 ñ***"]
    rows = overlapping_texts(8, 20) + [(900 + i, t) for i, t in enumerate(odd)]
    rows += [(r["doc_id"] + 1000, r["text"]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").limit(150).collect()]
    pieces = pack_documents(with_odd_columns(spark, rows), queries.tokenizer_file(), max_length=256)
    found: dict[int, list] = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["start"])):
        assert r["length"] == 1 << r["bucket"] <= 256
        assert len(r["tokens"]) == 4 * r["length"]
        assert r["offset"] == 0
        found.setdefault(r["doc_id"], []).append(r)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = found[doc_id]
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == ids, text
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    sequences = [r["sequence_id"] for own in found.values() for r in own]
    assert len(set(sequences)) == len(sequences)
    write_buckets(pieces, str(tmp_path / "packed"))
    assert spark.read.parquet(str(tmp_path / "packed")).count() == len(sequences)


def test_piece_lengths():
    assert piece_lengths(11, 4) == [4, 4, 2, 1]
    assert piece_lengths(1, 4) == [1]
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(None, os.devnull, max_length=100)


def test_held_out_languages(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    judged = queries.languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in judged) >= 0.97 * len(judged) > 100
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in judged)


def test_texts_without_a_language(spark):
    learned = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("le chat et le chien " * 9, "fr"), (None, "de"), ("x", None)], "text string, lang string")
    dictionaries = fit_dictionaries(learned)
    assert sorted(dictionaries) == ["en", "fr"]
    rows = [(1, None), (2, ""), (3, "12 + 4 = 16 _"), (4, "the dog and the cat"), (5, "le chien et le chat " * 5000)]
    got = {r["doc_id"]: r for r in identify_language(with_odd_columns(spark, rows), dictionaries).collect()}
    assert [got[d]["lang_pred"] for d in range(1, 6)] == ["und", "und", "und", "en", "fr"]
    assert [got[d]["accepted"] for d in range(1, 6)] == [False, False, False, True, True]
    assert identify_language(spark.createDataFrame([], TEXT), dictionaries).count() == 0


def test_copies_take_one_place_in_a_dictionary(spark):
    texts = [f"text {c}" for c in "abcdefgh"]
    rows = [(t, "en") for t in texts for _ in range(50)]
    words = fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"), excerpts=8)["en"].decode()
    assert sorted(words.split()) == sorted(" ".join(texts).split())


def test_templates_with_variable_fields_recur(spark):
    rng = random.Random(2)
    own = [" ".join(sentence(rng, 20, 5000)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(12)]
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal", "Ida", "Jo", "Kim", "Lu"]
    rows = [
        (i, f"{own[i]}\n\nPosted on {i + 1} May by {names[i]} in General news today\n  All   rights reserved.  \n{own[i]} again")
        for i in range(12)
    ]
    rows += [(50, None), (51, ""), (None, "All rights reserved."), (3, rows[3][1])]
    got = drop_recurring_lines(with_odd_columns(spark, rows), min_documents=5).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[0]["text"] == rows[0][1]  # the first document keeps its lines
    for i in range(1, 12):
        assert by_id[i]["text"] == f"{own[i]}\n\n{own[i]} again"
        assert (by_id[i]["n_lines"], by_id[i]["n_removed"]) == (5, 2)
    assert (by_id[50]["text"], by_id[51]["text"], by_id[None]["text"]) == (None, "", "All rights reserved.")
    assert drop_recurring_lines(spark.createDataFrame([], TEXT)).count() == 0


def test_lines_with_many_numbers_recur(spark):
    lines = ["Page {0} of {1}", "Posted on {0} March 20{1}", "Copyright 20{1}", "24/7"]
    rows = [(i, "\n".join([f"own{'abcdefgh'[i]}", *lines, "{0}.{1}"]).format(i + 1, i + 10)) for i in range(8)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()}
    assert got == {0: rows[0][1]} | {i: f"own{'abcdefgh'[i]}\n{i + 1}.{i + 10}" for i in range(1, 8)}


def test_fields_whose_values_recur_stay_fields(spark):
    # Each month stands in 50 lines and each name in 6, but a pair of both in two at most; the second template is rare.
    months, names = [f"month{c}" for c in "abcdefghijkl"], [f"name{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    places = [(i % 12, i * 7 % 100) for i in range(600)]
    rows = [(i, f"Posted on {i} {months[m]} by {names[(n + i // 300) % 100]} in General news today") for i, (m, n) in enumerate(places)]
    rows += [(1000 + i, f"Posted on {i} {months[i]} by {names[i]} in Local sports today") for i in range(8)]
    got = drop_recurring_lines(spark.createDataFrame(rows, TEXT)).where("n_removed = 0").collect()
    assert {r["doc_id"] for r in got} == {0, 1000}


def test_lines_go_from_the_right_one_of_rows_with_one_doc_id(spark):
    notice = "this notice stands in more than one document of this corpus"
    rows = [(1, f"one\n{notice}"), (2, f"two\n{notice}"), (2, f"{notice}\nthree"), (2, "four\nfive"), (2, "four\nfive")]
    rows += [(i, f"own{i}\nRead more") for i in range(10, 15)] + [(14, "Read more\nlast"), (14, "Read more\nlast"), (14, "a\nb")]
    left = [(r["doc_id"], r["text"]) for r in drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()]
    expected = [rows[0], (2, "two"), (2, "three"), *rows[3:6], *((i, f"own{i}") for i in range(11, 15)), (14, "last"), (14, "last"), (14, "a\nb")]
    assert sorted(left) == sorted(expected)


def test_long_lines_recur_from_two_documents_on(spark):
    rng = random.Random(4)
    own = [" ".join(sentence(rng, 30, 5000)) for _ in range(4)]
    long, short = "this notice stands in two documents that otherwise differ", "see also"
    rows = [(0, f"{own[0]}\n{long}\n{short}"), (1, f"{own[1]}\n{long}\n{short}"), (2, f"{own[0]}\n{own[2]} {own[3]}"), (3, f"{own[0]}\n{short}")]
    docs = spark.createDataFrame(rows, TEXT)
    left = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert left == {0: rows[0][1], 1: f"{own[1]}\n{short}", 2: f"{own[2]} {own[3]}", 3: short}
    spared = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs, spare_copies=True).collect()}
    assert spared == left | {3: rows[3][1]}  # the copy of document 0


def test_benchmark_passages_are_found_with_edits(spark):
    rng = random.Random(6)
    items = [(i, " ".join(sentence(rng, 25, 3000)) + ".") for i in range(20)] + [(90, None), (91, "w1 w2"), (None, "w1 w2 w3 w4 w5")]
    rows, expected = [], set()
    for d in range(60):
        words = sentence(rng, 200, 3000)
        if d % 3 == 0:
            item = d // 3
            copy = items[item][1].upper().split()
            if d % 2:
                copy[6], copy[13] = "changed", "two more"
                del copy[18]
            words[50:50] = copy
            expected.add((d, item))
        rows.append((d, " ".join(words)))
    rows += [(70, None), (71, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_passages(with_odd_columns(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected
    assert len(got) == len(expected)
    assert all(abs(r["first_word"] - 50) <= 3 and (r["score"] == 1) == (r["doc_id"] % 2 == 0) for r in got)
    assert benchmark_passages(spark.createDataFrame([], TEXT), benchmark).count() == 0
    assert benchmark_passages(with_odd_columns(spark, rows), benchmark.limit(0)).count() == 0


def test_long_items_and_parts_of_items_are_found(spark):
    rng = random.Random(12)
    long, other = sentence(rng, 20_000, 9000), sentence(rng, 500, 9000)
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(other))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(["own", *long])), (2, " ".join(["own"] * 9 + other[150:350])), (3, " ".join(other[:20]))], TEXT)
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_passages(docs, benchmark, common_share=1).collect()}
    assert got == {(1, 1): 1.0, (2, 2): 0.4}


@pytest.mark.parametrize("text", ["½ ² ①", "12 34", "_ -", "", None])
def test_texts_without_letters_have_no_language(text):
    model = Compressors({"en": b"the cat and the dog", "fr": "le chat été".encode()}, 2048)
    assert model.classify(text) == ("und", 0.0)


def test_alignment_scores_match_the_plain_recurrence():
    rng = random.Random(8)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
        assert alignment_scores([np.array(a)], [np.array(b)]).tolist() == [max(map(max, table))]
