import random
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkcurves.llm import jaccard, jobs
from sparkcurves.llm.arrays import lengths_to_offsets
from sparkcurves.llm.branches import plan_probes
from sparkcurves.llm.components import LINK_SCHEMA, connected_components
from sparkcurves.llm.jaccard import JaccardJoin, drop_near_duplicates
from sparkcurves.llm.set_trie import find_similar_sets
from sparkcurves.llm.shingles import ShingleOrder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    brute_force_components,
    random_text,
    make_shingles,
)
from tests.support.frames import assert_rows_equal


def make_borderline_corpus() -> list[str | None]:
    """Return shuffled groups of texts with similarities just above and below the thresholds."""
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(12):
        original = random_text(seed, 40 + 25 * seed)
        texts += [original, original.upper().replace(" ", "\n\t")]
        texts += [
            replace_random_words(original, n_edits, 100 * seed + n_edits)
            for n_edits in range(1, 8)
        ]
    shared_prefix = random_text(50, 120)
    texts += [f"{shared_prefix} {random_text(1000 + i, i % 40)}" for i in range(90)]
    words = random_text(51, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    long_text = random_text(52, 60_000)
    texts += [
        long_text,
        replace_random_words(long_text, 500, 1),
        replace_random_words(long_text, 5000, 2),
    ]
    random.Random(0).shuffle(texts)
    return texts


def make_templated_pages(
    n_pages: int, n_slots=13, n_values=8, ragged=False
) -> list[str]:
    """Generate pages from a 200-word template that differ only in their slot values.

    If `ragged` is set, each value has one to three words instead of exactly one.
    """
    rng = random.Random(n_slots)
    template = random_text(60, 200).split()
    pages = []
    for _ in range(n_pages):
        words = list(template)
        for slot in range(n_slots):
            value = rng.randrange(n_values)
            value_words = [f"value{value}-{i}" for i in range(1 + ragged * (value % 3))]
            words[7 + 15 * slot] = " ".join(value_words)
        pages.append(" ".join(words))
    return pages


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9).map(lambda n: 37 * n)), min_size=1, max_size=14),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.sampled_from([1, 30]),
)
def test_find_similar_sets_matches_brute_force(sets, threshold, run_length):
    sets = [
        {element + step for element in elements for step in range(run_length)}
        for elements in sets
    ]
    codes = np.array([code for elements in sets for code in sorted(elements)], np.int64)
    set_ids = np.arange(len(sets))
    offsets = lengths_to_offsets([len(elements) for elements in sets])
    matches = find_similar_sets(codes, offsets, set_ids[::2], set_ids, threshold)
    assert {(indexed, probe) for indexed, probes, _ in matches for probe in probes} == {
        (a, b)
        for a in set_ids[::2]
        for b in set_ids
        if a != b
        and sets[a]
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def test_groups_match_brute_force(documents):
    texts = make_borderline_corpus()
    assert_rows_equal(
        JaccardJoin(documents(texts)).groups(),
        brute_force_components(dict(enumerate(texts)), 5, 0.8),
    )


def test_chunking_blocks_preserves_all_links(documents, at_scale):
    texts = make_borderline_corpus()
    groups = JaccardJoin(
        documents(texts), width=4, threshold=0.85, part_shingles=2048
    ).groups()
    assert_rows_equal(groups, brute_force_components(dict(enumerate(texts)), 4, 0.85))


def test_pairs_and_link_counts_match_brute_force(documents):
    texts = make_borderline_corpus()
    sets = [make_shingles(text, 5) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    links = {
        (a, b): overlap / (len(sets[a]) + len(sets[b]) - overlap)
        for a, b in permutations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 9 * overlap >= 4 * (len(sets[a]) + len(sets[b]))
    }
    join = JaccardJoin(documents(texts), part_shingles=8192)
    set_pairs = {
        (set_ids[a], set_ids[b], similarity) for (a, b), similarity in links.items()
    }
    assert sorted(join.pairs().collect()) == sorted(p for p in set_pairs if p[0] < p[1])
    assert sorted(join.link_counts().collect()) == [
        (doc_id, len(shingles), set_ids[doc_id], sum(a == doc_id for a, _ in links))
        for doc_id, shingles in enumerate(sets)
    ]


def test_threshold_is_inclusive(documents):
    words = random_text(1, 23).split()
    other_words = random_text(2, 22).split()
    texts = [
        " ".join(doc_words)
        for doc_words in (words, words[:20], other_words, other_words[:19])
    ]
    groups = JaccardJoin(documents(texts), width=4, threshold=0.85).groups()
    assert sorted(groups.collect()) == [(0, 20, 0), (1, 17, 0), (2, 19, 2), (3, 16, 3)]


def test_large_group_is_split_without_materializing_all_pairs(documents, monkeypatch):
    original = random_text(3, 150)
    texts = [original] * 1000 + [
        replace_random_words(original, 1, seed) for seed in range(3000)
    ]
    link_counts = []

    def spy_connected_components(links):
        link_counts.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(jaccard, "connected_components", spy_connected_components)
    groups = JaccardJoin(documents(texts), part_shingles=1 << 17).groups()
    assert groups.groupBy("component_id").count().collect() == [(0, 4000)]
    assert max(link_counts) < 2 * len(texts)


def test_many_near_duplicates_around_threshold_match_brute_force(documents):
    originals = [random_text(6, 200), replace_random_words(random_text(6, 200), 7, 0)]
    texts = originals + [
        replace_random_words(originals[n % 2], 1 + n % 7, n) for n in range(1, 400)
    ]
    texts += [replace_random_words(text, 1, 0) for text in texts[::9]]
    assert_rows_equal(
        JaccardJoin(documents(texts)).groups(),
        brute_force_components(dict(enumerate(texts)), 5, 0.8),
    )


def test_branching_templated_pages_preserves_all_links(documents):
    texts = make_templated_pages(700, n_slots=11, n_values=4, ragged=True)
    texts += [
        replace_random_words(text, 1 + n % 4, n) for n, text in enumerate(texts[:60])
    ]
    texts += [" ".join(text.split()[: 170 + n]) for n, text in enumerate(texts[60:80])]
    groups = JaccardJoin(
        documents(texts), width=4, threshold=0.85, part_shingles=1 << 15
    ).groups()
    assert_rows_equal(groups, brute_force_components(dict(enumerate(texts)), 4, 0.85))


def test_similar_pairs_in_oversized_block_share_a_branch(spark, documents, at_scale):
    texts = make_templated_pages(400, n_slots=6, n_values=5, ragged=True)
    threshold = Fraction(19, 20)
    sets = [make_shingles(text, 4) for text in texts]
    docs = documents(texts)
    block = [(0, doc_id, len(shingles), doc_id) for doc_id, shingles in enumerate(sets)]
    members = spark.createDataFrame(
        block, "hub long, doc_id long, size long, root long"
    )
    plan = plan_probes(
        members, docs, ShingleOrder.of_corpus(docs, 4), threshold, 1 << 14
    ).toPandas()
    branches, probed = (
        rows.groupby("doc_id").hub.agg(set) for rows in (plan, plan[plan.is_probe])
    )
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(links) > 50 and plan.groupby("hub").size().max() < len(texts) / 4
    for a, b in links:
        assert branches[a] & branches[b] & (probed.get(a, set()) | probed.get(b, set()))


def test_join_input_grows_subquadratically_for_templated_pages(documents, monkeypatch):
    row_counts = []

    def fake_join(join, cells, report, schema):
        row_counts.append(cells.count())
        return cells.sparkSession.createDataFrame([], schema)

    def count_join_input_rows(n_pages: int) -> int:
        row_counts.clear()
        docs = documents(make_templated_pages(n_pages))
        JaccardJoin(docs, width=4, threshold=0.85, part_shingles=1 << 16).groups()
        return sum(row_counts)

    monkeypatch.setattr(JaccardJoin, "_join", fake_join)
    assert count_join_input_rows(8000) < 2.3**3 * count_join_input_rows(1000)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = random_text(4, 60)
    other_text = random_text(5, 60)
    rows = [
        (7, text, "a"),
        (7, text, "a"),
        (9, text, "b"),
        (None, text, "c"),
        (8, other_text, None),
    ]
    rows.append((3, None, "d"))
    docs = spark.createDataFrame(rows, "id int, `the.body` string, doc_id string")
    docs = docs.selectExpr(
        "*", "1 AS text", "2 AS row", "3 AS place", "4 AS component_id"
    )
    deduplicated = drop_near_duplicates(docs, "id", "the.body")
    assert deduplicated.columns == docs.columns
    assert sorted((row.id for row in deduplicated.collect()), key=str) == [
        3,
        7,
        8,
        None,
    ]


def test_empty_input_returns_no_groups(documents):
    groups = JaccardJoin(documents([])).groups()
    assert (groups.columns, groups.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_rejects_zero_threshold(documents):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(["a"]), threshold=0)


def test_connected_components_span_multiple_partitions(spark):
    path = random.Random(1).sample(range(300), 300)
    links = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (-5, -5),
    ]
    components = connected_components(
        spark.createDataFrame(links, LINK_SCHEMA), links_per_part=100
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1300), 5000], 1000
    )
    assert sorted(components.collect()) == sorted(expected.items())


def test_job_matches_brute_force_on_sample_documents(
    spark, sample_dir, sample_documents
):
    texts = dict(zip(sample_documents.doc_id, sample_documents.text))
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, sample_dir),
        brute_force_components(texts, 4, 0.85),
    )
