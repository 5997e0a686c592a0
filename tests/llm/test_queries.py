"""Tests for the corpus queries on sample data and the pipeline on a corpus with known cases."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import LABEL_SCHEMA, to_arrow_table, replace_random_words, prose
from tests.support import assert_same_rows, collect_by_key, read_input_rows
from tillwatch.llm import queries, result_sql


@pytest.fixture
def sample(data_folder):
    return data_folder("sf0.01")


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.archive_round_trip,
        queries.exact_top_matches,
    ],
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(result_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, sample).toArrow(), expected)


def test_approximate_neighbours_meet_recall_target(spark, sample):
    rows = read_input_rows(sample, "embeddings")
    ground_truth = set()
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    for query_index in np.flatnonzero(ids % 100 == 0):
        ranked = np.lexsort(
            (ids, np.linalg.norm(vectors - vectors[query_index], axis=1))
        )
        ground_truth |= {
            (ids[query_index], vec_id)
            for vec_id in ids[ranked[ranked != query_index][:10]]
        }
    actual = queries.approximate_neighbours(spark, sample).collect()
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(ground_truth)


def test_extracted_page_text_matches_article_blocks(spark, sample):
    actual = collect_by_key(queries.page_main_texts(spark, sample), "page_id", "text")
    for page in read_input_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]] == "\n".join(filter(None, blocks))


def test_toxicity_model_meets_f1_target_on_held_out_documents(spark, sample):
    actual = collect_by_key(
        queries.toxicity_scores(spark, sample), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, _) in actual.items()
    )
    labels = [
        row for row in read_input_rows(sample, "labels") if actual[row["doc_id"]][0]
    ]
    confusion = Counter((row["toxic"], actual[row["doc_id"]][1]) for row in labels)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )


def test_pipeline_packs_clean_deduplicated_documents_by_mix_weights(spark, tmp_path):
    def make_document(doc_id, text):
        return doc_id, text, "en", "heavy" if doc_id % 2 else "light"

    clean = [make_document(i, " ".join(prose(i, 100))) for i in range(280)]
    duplicates = [
        make_document(300 + i, replace_random_words(prose(i, 100), i, i % 2))
        for i in range(40)
    ]
    # The two nonsense words are placeholders for toxic terms.
    toxic = [
        make_document(i, " ".join(prose(i, 98)) + " grobnik snarfle")
        for i in range(400, 480)
    ]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic]
    pq.write_table(
        to_arrow_table([*clean, *duplicates, *toxic, (500, None)]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(to_arrow_table(labels, LABEL_SCHEMA), tmp_path / "labels.parquet")

    packed_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    assert max(packed_counts) < 280
    assert Counter(packed_counts[doc_id] for doc_id in range(1, 280, 2)) == {
        1: 80,
        2: 60,
    }
    assert Counter(packed_counts[doc_id] for doc_id in range(0, 280, 2)) == {
        0: 60,
        1: 80,
    }
