import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from refrain.llm.hashing import hash_windows, hash_words
from refrain.llm.ragged import slice_batches_by_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé\x00 \n", max_size=60), min_size=1, max_size=6))
def test_word_and_window_hashes_match_iff_inputs_match(texts):
    words = [text.lower().encode().split() for text in texts]
    word_hashes = hash_words(pa.array(["skipped", *texts])[1:])
    windows = [
        (*row[i : i + 1], *row[i + 2 : i + 3])
        for row in words
        for i in range(max(len(row) - 2, 1))
    ]
    assert word_hashes.lengths.tolist() == [len(row) for row in words]
    for items, hashes in [
        (sum(words, []), word_hashes.values),
        (windows, hash_windows(word_hashes, "101").values),
    ]:
        assert (
            len(set(items))
            == len(set(hashes))
            == len(set(zip(items, hashes, strict=True)))
        )


def test_batch_slices_are_size_bounded_and_preserve_all_rows():
    texts = ["x" * size for size in (0, 900, 50_000, 10, 900, 900, 900, 0)]
    chunks = [
        batch["text"].to_pylist()
        for batch in slice_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", 2000
        )
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 2000 for chunk in chunks)
