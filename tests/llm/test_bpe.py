"""Test the merge tree against a naive scan, and tokenization against the `tokenizers` library."""

import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from petalworks.functions.literals import create_literal_df
from petalworks.llm import bpe, jobs, plain_words
from petalworks.llm.merge_tree import MergeTable
from tests.llm.corpus import edge_case_rows, generate_text, make_text_df
from tests.support import assert_rows_equal

# The first merge needs a symbol produced by a later one, so merges do not apply in rank order.
MERGES = [
    (4, 0, 7),
    (0, 0, 3),
    (0, 1, 4),
    (3, 3, 5),
    (2, 4, 6),
    (1, 1, 8),
    (7, 7, 9),
    (5, 5, 10),
]


def merge_by_scanning(word):
    ranks, word = {(a, b): rank for rank, (a, b, _) in enumerate(MERGES)}, list(word)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, i = min(candidates)
        word[i : i + 2] = [MERGES[rank][2]]
    return word


def reference_tokenize(path, rows):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def character_soup(seed):
    rng = random.Random(seed)
    ranges = [(0, 128), (0, 128), (128, 0x600), (0x1E00, 0x3100), (0x1F300, 0x1FB00)]
    return "".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(300))


@pytest.mark.parametrize("count", [12, 2000])
def test_merges_leftmost_lowest_rank_pair_first(count):
    rng = random.Random(count)
    words = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 70)) for _ in range(count)]
    words += [[0] * length for length in (1, 2, 3, 7, 8, 9, 64)]
    lengths = np.array(list(map(len, words)))
    symbols, merged_lengths = MergeTable(MERGES).merge_words(
        np.concatenate(words), lengths
    )
    merged = [
        word.tolist() for word in np.split(symbols, np.cumsum(merged_lengths)[:-1])
    ]
    assert merged == list(map(merge_by_scanning, words))


@pytest.mark.parametrize("file", [jobs.BPE_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, tokenizer_dir, file):
    texts = [
        generate_text(500, 1, "fr").title(),
        generate_text(500, 1, "de"),
        *map(character_soup, range(200)),
    ]
    rows = edge_case_rows(texts)
    vocabulary = bpe.Vocabulary(tokenizer_dir / file)
    encoded_df = make_text_df(spark, rows).withColumn(
        "ids", bpe.encode_text(vocabulary)
    )
    result = encoded_df.select("doc_id", "ids", bpe.decode_tokens(vocabulary))
    assert_rows_equal(result, reference_tokenize(tokenizer_dir / file, rows))


def test_all_plain_letters_match_reference_tokenizer(spark, tokenizer_dir):
    characters = pa.array([chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    letters = characters.filter(plain_words.is_plain(characters)).to_pylist()
    suffixes = ["", *".,;:!?", "..", "'s", "İ", "\N{COMBINING ACUTE ACCENT}"]
    texts = [
        " ".join([letter.join(letters), *(letter + suffix for suffix in suffixes)])
        for letter in letters
    ]
    rows = list(enumerate(texts))
    path = tokenizer_dir / jobs.BPE_FILE
    round_trip_df = make_text_df(spark, rows).withColumn(
        "coded", bpe.round_trip(bpe.Vocabulary(path))
    )
    assert_rows_equal(
        round_trip_df.select("doc_id", "coded.*"), reference_tokenize(path, rows)
    )


def test_plain_word_fast_path_rejects_unsupported_tokenizer_configs(tokenizer_dir):
    config = json.loads((tokenizer_dir / jobs.BPE_FILE).read_text(encoding="utf-8"))
    *other_normalizers, _ = config["normalizer"]["normalizers"]
    strip_accents = {
        "type": "Sequence",
        "normalizers": [*other_normalizers, {"type": "StripAccents"}],
    }
    assert plain_words.supports_tokenizer(config)
    assert not plain_words.supports_tokenizer(config | {"normalizer": None})
    assert not plain_words.supports_tokenizer(config | {"normalizer": strip_accents})
    assert not plain_words.supports_tokenizer(
        config | {"added_tokens": [{"content": "end."}]}
    )


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer_dir):
    vocabulary = bpe.Vocabulary(tokenizer_dir / jobs.BPE_FILE)
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    assert_rows_equal(
        ids_df.select(bpe.decode_tokens(vocabulary)),
        [("",), ("",), ("! <|endoftext|>",)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_yields_no_tokens(spark, rows):
    counts_df = jobs.tokenize(make_text_df(spark, rows)).select("doc_id", "n_tokens")
    assert_rows_equal(counts_df, [(doc_id, 0) for doc_id, _ in rows])


def test_rejects_options_that_would_change_token_ids(tokenizer_dir, tmp_path):
    config = json.loads((tokenizer_dir / jobs.BPE_FILE).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(tmp_path / "changed.json")


def test_job_hashes_token_ids_and_decoded_text(
    spark, typical_dir, tokenizer_dir, sample_documents
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    assert_rows_equal(
        jobs.bpe_round_trip(spark, typical_dir),
        [
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
            for doc_id, ids, text in reference_tokenize(
                tokenizer_dir / jobs.BPE_FILE, rows
            )
        ],
    )
