"""Check the external priority queue, induced sorting and deduplication against brute force on synthetic data."""

import heapq
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.llm.suffixes import remove_repeated_bytes
from leafline.llm.suffixes.external import SpillingQueue, Workspace
from leafline.llm.suffixes.induced import sort_suffixes
from tests.llm.brute_force import segments_outside_spans, repeated_byte_spans
from tests.llm.corpora import Doc, to_dataframe, collect_in_input_order, generate_text

PERIODIC_SEQUENCES = st.builds(
    lambda pattern, n_repeats: pattern * n_repeats,
    st.lists(st.integers(1, 4), max_size=9),
    st.integers(1, 12),
)


def assert_matches_brute_force(docs, result, width):
    texts = [(doc.text or "").encode() for doc in docs]
    for text, spans, row in zip(
        texts, repeated_byte_spans(texts, width), result, strict=True
    ):
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == b"".join(segments_outside_spans(text, spans))
        assert row["kept_text"] == "".join(
            segment.decode(errors="ignore")
            for segment in segments_outside_spans(text, spans)
        )
        assert row["n_removed"] == len(text) - len(row["kept_bytes"])


@pytest.fixture(scope="module")
def spill_dir(tmp_path_factory):
    spill_path = tmp_path_factory.mktemp("spill")
    yield str(spill_path)
    assert not any(spill_path.iterdir())


def test_spilling_queue_matches_heap_across_many_sorted_runs(spill_dir):
    rng, queue, heap = random.Random(0), SpillingQueue(Workspace(spill_dir, 200)), []
    for batch in np.array_split(np.random.default_rng(0).permutation(60_000), 400):
        queue.push(np.sort(batch), -np.sort(batch))
        heap += batch.tolist()
        heapq.heapify(heap)
        if len(heap) > 30_000:
            keys, values = queue.peek(rng.randrange(1, 3_000))
            assert (
                keys.tolist()
                == (-values).tolist()
                == [heapq.heappop(heap) for _ in keys]
            )
            queue.drop(len(keys))
    assert np.concatenate([keys for keys, _ in queue.drain()]).tolist() == sorted(heap)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(PERIODIC_SEQUENCES, max_size=5),
    st.sampled_from([1, 3, 20, 300]),
    st.sampled_from([16, 1_000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    spill_dir, sequences, max_lcp, block_items
):
    text = [*sum(sequences, []), 0]
    suffixes = sort_suffixes(
        np.array(text, np.uint16), 5, max_lcp, Workspace(spill_dir, block_items)
    )
    starts = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[previous:], text[current:]]))
        for previous, current in zip(starts, starts[1:])
    ]
    assert suffixes.starts.tolist() == starts
    assert suffixes.common.tolist() == [
        0,
        *(min(length, max_lcp) for length in lcp_lengths),
    ]


def test_shard_sort_peak_memory_is_below_suffix_array_size(spill_dir):
    content = generate_text(100_000, "shard").encode() * 2 + b"\0"
    tracemalloc.start()
    suffixes = sort_suffixes(
        np.frombuffer(content, np.uint8), 256, 200, Workspace(spill_dir, 8_192)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < suffixes.starts.nbytes
    assert np.count_nonzero(suffixes.common == 200) == len(content) // 2 - 199
    prefixes = [content[start : start + 30] for start in suffixes.starts[::101]]
    assert prefixes == sorted(prefixes)


@pytest.mark.usefixtures("either_size")
def test_edge_case_rows_match_brute_force(odd_rows, odd_docs):
    result = collect_in_input_order(
        remove_repeated_bytes(odd_docs.withColumn("removed_spans", odd_docs.source))
    )
    assert_matches_brute_force(odd_rows, result, 200)


@pytest.mark.usefixtures("either_size")
def test_random_repeats_with_frequent_anchors_match_brute_force(spark):
    rng = random.Random(0)
    docs = [
        Doc(doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(200)
    ]
    assert_matches_brute_force(
        docs,
        collect_in_input_order(remove_repeated_bytes(to_dataframe(spark, docs), 20)),
        20,
    )
