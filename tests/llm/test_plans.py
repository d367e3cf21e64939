"""Test the corpus plans against their equivalent SQL, and the pipeline end to end."""

import pytest

import corpus_pipeline
from notifact.llm import plans
from notifact.llm.tasks import checkpoint_to_storage
from notifact.plans.sql import load_equivalent_sql
from tests.builders import make_df, collect_values
from tests.comparison import assert_matches_sql
from tests.llm.texts import make_documents_df, make_prose


def write_data_folder(spark, data_dir, rows, trusted_ids) -> str:
    make_documents_df(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = make_df(
        spark,
        [(doc_id, 1, None) for doc_id in trusted_ids],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "plan", [plans.hamming_neighbors, plans.near_copy_classes, plans.warc_round_trip]
)
def test_plan_matches_equivalent_sql(spark, small_data, plan):
    assert_matches_sql(plan(spark, small_data), load_equivalent_sql(plan), small_data)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, make_prose(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 30)
    ]
    clean_rows += [
        (60, make_prose(60, 200), None),
        (61, make_prose(61, 20_000), "north"),
    ]
    # Synthetic rows to drop: low-quality text, text with no identifiable language, and duplicates.
    expected_drops = {
        "quality": [
            (100, make_prose(100, 99).upper(), "north"),
            (101, None, "north"),
            (102, "", None),
        ],
        "language": [(110, "1 2 3 4 5 6", "other")],
        "near_duplicates": [
            (120, clean_rows[0][1], "north"),
            (121, f"{clean_rows[1][1]} mia pe", "south"),
            clean_rows[2],
        ],
    }
    rows = [
        *clean_rows,
        *(row for stage_rows in expected_drops.values() for row in stage_rows),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows, range(50))
    docs_df = plans.read_corpus_table(spark, data_dir)
    remaining_ids = sorted(row[0] for row in rows)
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, data_dir))
        for row in expected_drops[name]:
            remaining_ids.remove(row[0])
        assert (docs_df.columns, collect_values(docs_df, "doc_id")) == (
            columns,
            remaining_ids,
        )
    assert collect_values(
        corpus_pipeline.pack(spark, docs_df, data_dir).filter("start = 0"), "doc_id"
    ) == list(range(62))


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
