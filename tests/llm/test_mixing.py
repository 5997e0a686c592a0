from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import prose, table, split_words
from tests.support import get_physical_plan
from tillwatch.llm import mixing
from tillwatch.llm.mixing import MixConfig


def documents(source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (i, " ".join(prose(i, 1 + i % 9)), "en", name) for i, name in enumerate(sources)
    ]


def compute_expected_targets(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        new_caps = {name: max_epochs * sizes[name] for name in uncapped}
        new_caps = {
            name: cap for name, cap in new_caps.items() if scale * weights[name] > cap
        }
        if not new_caps:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= new_caps


def sample_fractional_epoch(sorted_docs, target_words):
    def count_words(docs):
        return sum(size for *_, size in docs)

    def split_at_budget(docs, budget):
        cutoff = sum(total <= budget for total in accumulate(size for *_, size in docs))
        return docs[:cutoff], docs[cutoff : cutoff + 1], docs[cutoff + 1 :]

    prefix, overflow, remaining = split_at_budget(sorted_docs, target_words)
    gap = target_words - count_words(prefix)
    fillers, filler_overflow, _ = split_at_budget(
        [doc for doc in remaining if count_words([doc]) <= gap], gap
    )
    suffixes = fillers, fillers + filler_overflow, overflow
    return prefix + min(suffixes, key=lambda suffix: abs(count_words(suffix) - gap))


def test_mix_matches_full_sort_reference_per_source(spark):
    # "B" hits its epoch cap immediately; "a" only after the excess from "B" is redistributed.
    rows = documents({"B": 20, "a": 100, "b": 1500, "é": 400, None: 160})
    config = MixConfig(weights=(5, 2, 1))
    docs = table(spark, rows)
    report_by_id = {
        row.doc_id: row for row in mixing.build_mix_report(docs, config).collect()
    }

    by_source = defaultdict(list)
    for doc_id, source, _, key in mixing._compute_sampling_keys(
        docs, config, col("doc_id")
    ).collect():
        by_source[source].append((key, doc_id, len(split_words(rows[doc_id][1]))))
    sizes = {
        source: sum(size for *_, size in source_docs)
        for source, source_docs in by_source.items()
    }
    targets = compute_expected_targets(sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2})
    assert targets["a"] == 3 * sizes["a"] > sum(sizes.values()) * 2 / 15

    for source, source_docs in by_source.items():
        epochs, remainder = divmod(targets[source], sizes[source])
        sampled_ids = {
            doc_id
            for _, doc_id, _ in sample_fractional_epoch(sorted(source_docs), remainder)
        }
        for _, doc_id, size in source_docs:
            row = report_by_id.pop(doc_id)
            assert (row.size, row.source_size) == (size, sizes[source])
            assert row.target == pytest.approx(targets[source])
            assert row.taken == size * (epochs + (doc_id in sampled_ids)) <= 3 * size
    assert not report_by_id


def test_oversized_document_is_skipped_for_shorter_documents(spark):
    rows = [(i, "three short words", "en", "web") for i in range(1, 301)]
    docs = table(spark, [(0, "book " * 1100, "en", "web"), *rows])
    quality_expr = when(col("doc_id") == 0, 1e12).otherwise(1)
    report = mixing.build_mix_report(
        docs, MixConfig({"web": 1}, share=0.3, quality=quality_expr)
    ).collect()
    assert sum(row.taken for row in report) == report[0].target == 600


def test_sampling_is_weighted_by_quality(spark):
    docs = table(spark, [(i, "word", "en", "only") for i in range(20_000)])
    config = MixConfig({"only": 1}, share=0.05, quality=col("doc_id") % 2 * 3000 + 1000)
    sample_counts = Counter(
        row.doc_id % 2 for row in mixing.mix_documents(docs, config).collect()
    )
    assert sample_counts.total() == 1000 and 750 < sample_counts[1] < 840


def test_mix_downweights_noisy_documents_without_shuffling_text(spark, tmp_path):
    rows = [
        (i, "buy$$$ now$$$" if i % 2 else "plain words", "en", "web")
        for i in range(400)
    ]
    table(spark, [*rows, (400, "left out", "en", "unnamed")]).write.parquet(
        f"{tmp_path}/docs"
    )
    mixed_df = mixing.mix_documents(
        spark.read.parquet(f"{tmp_path}/docs"), MixConfig({"web": 1}, 0.25)
    )
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    sample_counts = Counter(row.text for row in mixed_df.collect())
    assert (
        sample_counts.total() == 100
        and sample_counts["plain words"] > 85
        and not sample_counts["left out"]
    )


def test_edge_case_mix_matches_report_after_repartitioning(spark):
    rows = documents({"a": 30, "b": 30})
    rows += [
        (60, None, None, "a"),
        (61, " \n", None, "void"),
        (None, "no id", None, "a"),
    ]
    rows += [(62, "twice", None, "b")] * 2 + [(63, "long " * 200_000, None, "c")]
    docs = table(
        spark, rows, clashing=["row", "size", "key", "copies", "target", "col"]
    )
    report = mixing.build_mix_report(docs, MixConfig((5, 2, 1))).collect()
    assert len(report) == len(rows)
    assert {(row.size, row.taken) for row in report if row.doc_id in (60, 61)} == {
        (0, 0)
    }

    mixed_df = mixing.mix_documents(docs.repartition(5), MixConfig((5, 2, 1)))
    assert mixed_df.columns == docs.columns
    reported_counts = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == reported_counts
    assert (reported_counts[62], reported_counts[63]) == (6, 1)


def test_empty_input_returns_no_rows(spark):
    assert mixing.build_mix_report(table(spark, []), MixConfig((1,))).collect() == []
