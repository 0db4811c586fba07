import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fitloom.llm.arrays import TextBuffer, hash_windows, slice_by_size
from fitloom.llm.components import connected_components, find_local_roots
from fitloom.plans.partitioning import create_local_frame
from tests.llm.corpora import reference_connected_components, split_words

TEXTS = st.lists(st.none() | st.text("ab \n\x0b\x00\x1cé", max_size=30), max_size=6)


@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = TextBuffer.of(pa.array(["skipped", *texts])[1:]).words()
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), expected)))
        == len(set(expected))
    )


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 9))
def test_window_hashes_match_only_for_equal_windows(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = hash_windows(np.array(values), width)
    assert (
        len(set(hashes))
        == len(set(zip(hashes, windows, strict=True)))
        == len(set(windows))
    )


def test_slice_by_size_covers_all_rows_and_splits_at_limit():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert not list(slice_by_size(np.zeros(0, int)))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_find_local_roots_returns_min_node_per_component(edges):
    roots = find_local_roots(20, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((2**62, -node) for node in range(1, 200)),
        (77, 77),
        (80, 81),
        (81, 80),
    ]
    actual = connected_components(
        create_local_frame(spark, edges, "one bigint, other bigint")
    ).frame.collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
