"""Round-trip tests for tokenization, the separator scan and the compressed token store."""

import heapq
import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeline.llm.kernels.huffman import HuffmanCode, code_lengths
from gaugeline.llm.queries import VOCABULARY
from gaugeline.llm.token_counts import count_tokens
from gaugeline.llm.token_store import read_token_store, write_token_store
from gaugeline.llm.tokenization import TextEncoder
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_token_ids(
    encoder: TextEncoder, texts: list[str | None]
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text in a single tokenizer call."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary):
    rng = random.Random(1)
    fragments = [
        *"aAbΣİé1.,'! \n\t\x0b\x01\x1c\x85\xa0́ 😀",
        "'s",
        "<|endoftext|>",
        "|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    letters = [
        chr(code_point) for code_point in range(0x530) if chr(code_point).isalpha()
    ]
    texts += [
        "".join(rng.choices(letters, k=3)) + rng.choice(["", ".", ","])
        for _ in range(9000)
    ]
    texts += [text or "" for _, text in edge_case_rows()]
    encoder = TextEncoder.from_file(vocabulary, end_id=1)
    batches = [pa.record_batch({"text": chunk}) for chunk in (texts[:500], [""], texts)]
    result = [
        ids.row(i).tolist()
        for batch, ids in encoder.encode(batches)
        for i in range(len(batch))
    ]
    assert result == reference_token_ids(encoder, [*texts[:500], "", *texts])


@pytest.mark.parametrize("dtype, block_ids", [("<u2", 1), ("<u2", 7), (">u4", 1000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_ids
):
    rng = random.Random(2)
    lengths_by_file = {
        "a": [1, 1, 5, 700, 7, 1],
        "b c%20": rng.choices(range(1, 31), k=40),
        "d": [],
    }
    tail_lengths = {"a": 0, "b c%20": 9, "d": 300}
    expected = []
    for name, lengths in lengths_by_file.items():
        # The separator's byte pattern also occurs across the boundary of two adjacent token IDs.
        ids = [i for n in lengths for i in [*[0x0201] * (n - 1), 0x0102]] + [
            5
        ] * tail_lengths[name]
        (tmp_path / f"{name}.bin").write_bytes(b"head" + np.array(ids, dtype).tobytes())
        sizes = lengths + [tail_lengths[name]] * bool(tail_lengths[name])
        starts = accumulate(sizes, initial=0)
        expected += [
            (name, i, start, n, i < len(lengths))
            for i, (n, start) in enumerate(zip(sizes, starts))
        ]
    (tmp_path / "empty.bin").write_bytes(b"head")
    counts = count_tokens(
        spark, str(tmp_path), 0x0102, dtype, header_bytes=4, block_ids=block_ids
    )
    name = "regexp_extract(path, '([^/]*).bin$')"
    assert_same_rows(counts.selectExpr(name, "* EXCEPT (path)"), expected)


def test_count_tokens_accepts_empty_directory_and_rejects_truncated_id(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).count() == 0
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends inside an id"):
        count_tokens(spark, str(tmp_path), 0)


def test_code_lengths_are_optimal_within_length_limit():
    counts = np.array([13, 1, 2, 3, 5, 8, 1])
    candidates = (
        lengths
        for lengths in product(range(1, 5), repeat=7)
        if sum(2.0**-n for n in lengths) <= 1
    )
    assert code_lengths(counts, 4) @ counts == min(
        counts @ lengths for lengths in candidates
    )

    counts = np.random.default_rng(0).integers(1, 1000, 500)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged_weight := heapq.heappop(heap) + heapq.heappop(heap))
        cost += merged_weight
    assert code_lengths(counts, 25) @ counts == cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


@pytest.mark.parametrize("n_symbols, limit", [(1, 5), (2, 1), (50, 6), (50, 25)])
def test_blocks_decode_independently(n_symbols, limit):
    symbols = 3 * np.arange(n_symbols)
    lengths = code_lengths(1 << np.arange(n_symbols), limit)
    assert lengths.max() <= limit and (2.0**-lengths).sum() <= 1
    code = HuffmanCode(symbols, lengths)
    ids = np.random.default_rng(1).choice(symbols, 1000)
    checkpoints, bits = code.encode(ids, 64)
    assert code.decode(bits, checkpoints, 64, 1000).tolist() == ids.tolist()
    assert code.decode(bits, checkpoints[5:6], 64, 64).tolist() == ids[320:384].tolist()


def test_token_store_round_trip_preserves_ids_and_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (i, " ".join(random_words(rng, rng.randint(0, 80))))
        for i in rng.sample(range(900), 300)
    ]
    rows += edge_case_rows()
    encoder = TextEncoder.from_file(VOCABULARY, end_id=1)
    store_dir = tmp_path / "a store"
    docs = with_clashing_columns(make_documents(spark, rows))
    write_token_store(docs, str(store_dir), encoder, block_ids=100, frame_ids=3000)

    result = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    doc_ids, texts = zip(*rows)
    assert_same_rows(decoded, zip(doc_ids, reference_token_ids(encoder, texts)))
    assert [row.doc_id for row in result] == sorted(
        doc_ids, key=lambda i: (i is None, i or 0)
    )
    starts = list(accumulate((len(ids) for _, ids in decoded), initial=0))
    assert [row.start for row in result] == starts[:-1]
    assert (
        sum(file.stat().st_size for file in store_dir.glob("*.huf")) < 1.5 * starts[-1]
    )

    with pytest.raises(FileExistsError):
        write_token_store(docs, str(store_dir), encoder)
    # Deliberately corrupt one byte.
    corrupt_file = next(store_dir.glob("*.huf"))
    data = corrupt_file.read_bytes()
    corrupt_file.write_bytes(data[:-1] + bytes([data[-1] ^ 0x80]))
    with pytest.raises(Exception, match="damaged"):
        read_token_store(spark, str(store_dir)).collect()
