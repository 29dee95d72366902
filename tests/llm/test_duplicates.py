"""Tests for exact and near-duplicate detection and removal."""

import random
import re

import pytest
from pyspark.sql.functions import count

from loadloom.llm import simhash
from loadloom.llm.components import connected_components
from loadloom.llm.documents import document_key, keep_documents, salted_join
from loadloom.llm.exact_dedup import DigestIndex
from loadloom.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import Document, make_documents_df, normalize_rows
from tests.support import get_executed_plan, collect_sorted_rows


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_exact_dedup_keeps_one_row_per_text(spark, odd_docs, odd_rows, tmp_path):
    groups = {}
    for row in odd_rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(
            row.doc_id
        )
    index = DigestIndex.open(spark, str(tmp_path / "it's an index"))

    decisions = index.add(odd_docs).collect()
    expected = [
        (doc_id, min_doc_id(ids), len(ids)) for ids in groups.values() for doc_id in ids
    ]
    assert normalize_rows(row[:3] for row in decisions) == normalize_rows(expected)
    expected_ids = normalize_rows((min_doc_id(ids),) for ids in groups.values())
    assert (
        normalize_rows((row.doc_id,) for row in decisions if row.kept) == expected_ids
    )

    deduped_df = index.deduplicate(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert normalize_rows(deduped_df.select("doc_id")) == expected_ids
    assert index.entries().count() == len(groups)


def test_reopened_index_deduplicates_against_earlier_batches(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), buckets=3)
    index.add(
        make_documents_df(spark, [Document(5, "old  text"), Document(6, " old text")])
    )
    index.close()

    index = DigestIndex.open(spark, str(tmp_path), buckets=99)
    new_batch = make_documents_df(
        spark, [Document(1, "old\ntext"), Document(3, "new"), Document(2, "new")]
    )
    expected = [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert collect_sorted_rows(index.add(new_batch).drop("text_sha256")) == expected
    assert (index.buckets, index.entries().count()) == (3, 3)

    plan = get_executed_plan(
        index.unseen(create_small_dataframe(spark, [(b"1",), (b"2",)], "digest binary"))
    )
    assert re.search(r"SortMergeJoin.*LeftAnti", plan)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


@pytest.mark.parametrize("buckets", [None, 5])
def test_index_compaction_preserves_dedup_decisions(spark, tmp_path, buckets):
    index = DigestIndex.open(spark, str(tmp_path / "old"), buckets=2)
    for batch in (range(40), range(30, 70)):
        index.add(
            make_documents_df(
                spark, (Document(doc_id, str(doc_id)) for doc_id in batch)
            )
        )

    compacted = index.compacted(str(tmp_path / "new"), buckets=buckets)
    assert normalize_rows(compacted.entries()) == normalize_rows(index.entries())
    assert [len(idx.entries().inputFiles()) for idx in (index, compacted)] == [
        4,
        buckets or 2,
    ]
    decisions = compacted.add(
        make_documents_df(spark, [Document(100, "7"), Document(101, "70")])
    )
    assert collect_sorted_rows(decisions.select("doc_id", "keep_id")) == [
        (100, 7),
        (101, 101),
    ]
    with pytest.raises(FileExistsError):
        index.compacted(str(tmp_path / "new"))


def test_near_duplicate_groups_match_brute_force(odd_docs, odd_rows):
    fingerprints = [brute_force.simhash(row.text) for row in odd_rows]
    edges = brute_force.near_duplicate_pairs(set(fingerprints), 4)
    components = brute_force.components(set(fingerprints), edges)
    canonical_ids = {
        group: min_doc_id(
            row.doc_id for row, fp in zip(odd_rows, fingerprints) if fp in group
        )
        for group in components.values()
    }
    expected = [
        (row.doc_id, fp, canonical_ids[components[fp]])
        for row, fp in zip(odd_rows, fingerprints)
    ]
    groups = simhash.group_near_duplicates(odd_docs, max_distance=4).collect()
    assert edges
    assert normalize_rows(
        (row[0], row[1] % 2**64, row[2]) for row in groups
    ) == normalize_rows(expected)

    deduped_df = simhash.drop_near_duplicates(odd_docs, max_distance=4)
    assert deduped_df.columns == odd_docs.columns
    assert normalize_rows(deduped_df.select("doc_id")) == normalize_rows(
        (doc_id,) for doc_id in canonical_ids.values()
    )


@pytest.mark.parametrize(
    ("distance", "segments", "crowded_above"),
    [(2, 2, 256), (2, 2, 3), (3, 3, 256), (0, 2, 3)],
)
def test_multi_index_finds_all_near_duplicate_pairs(
    spark, distance, segments, crowded_above
):
    rng, fingerprints = random.Random(3), set()
    for base_hash in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(200):
            bits = rng.sample([*range(0, 64, 5), 31, 32, 63], rng.randrange(4))
            fingerprints.add((base_hash ^ sum(1 << bit for bit in bits)) - 2**63)
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    pairs = simhash.find_near_duplicate_pairs(
        fingerprints_df,
        max_distance=distance,
        segments=segments,
        crowded_above=crowded_above,
    )
    actual = {tuple(sorted(pair)) for pair in pairs.collect()}
    assert actual == brute_force.near_duplicate_pairs(fingerprints, distance)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    edges = {
        *((node, node + 1) for node in range(60)),
        *((100, leaf) for leaf in range(101, 200)),
        *((-1, -2), (-2, -3), (-3, -1), (-2, -1)),
    }
    nodes_by_root = {}
    for node, root in connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect():
        nodes_by_root.setdefault(root, []).append(node)
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_long_chain_does_not_inflate_plan_size_estimates(spark):
    roots = connected_components(spark.range(3000).selectExpr("id AS a", "id + 1 AS b"))
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20
    assert collect_sorted_rows(roots.groupBy("root").count().drop("root")) == [(3001,)]


def test_salted_join_distributes_skewed_key_and_keeps_unmatched_rows(spark):
    skewed_df = spark.range(3000).selectExpr("id", "greatest(id, 1999) AS root")
    lookup_df = create_small_dataframe(
        spark, [(1999, "hot"), (2000, "rare")], "root long, name string"
    )
    joined_df = salted_join(skewed_df, lookup_df, "root", "id", how="left")
    assert re.search(
        r"SortMergeJoin \[root#\w+, salt#\w+\].*LeftOuter", get_executed_plan(joined_df)
    )
    assert collect_sorted_rows(joined_df.groupBy("name").agg(count("id"))) == [
        (None, 999),
        ("hot", 2000),
        ("rare", 1),
    ]


def test_duplicate_rows_are_pruned_before_shuffle(spark):
    docs = spark.range(90).selectExpr(
        "nullif(id % 3, 0) AS doc_id", "string(id % 3) AS text", "id"
    )
    deduped_df = keep_documents(docs, docs.filter("text < '2'").select(document_key()))
    plan_below_limit = re.search(
        r"(?s)WindowGroupLimit[^\n]*Partial(.*?)Range", get_executed_plan(deduped_df)
    )[1]
    assert "Exchange" not in plan_below_limit
    assert collect_sorted_rows(deduped_df.drop("id")) == [(None, "0"), (1, "1")]
