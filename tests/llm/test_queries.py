"""The bound queries and the pipeline on the sample tables, and on made-up odd and empty ones."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    apply_random_edits,
    prose,
)
from tests.support import assert_same_rows, values
from tickyard.llm import queries, stated_results
from tickyard.llm.__main__ import main
from tickyard.settings import BROADCAST_BYTES, ROWS_PER_TASK

QUERIES = {query.__name__: query for query in queries.QUERIES}
BENCHMARK_ITEM = prose(77, 30, "bb")


def write_corpus(folder: Path, rows: list[tuple]) -> str:
    """A data folder in which every table has further columns with names that the operators use themselves."""
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    marks = pa.array(
        [(0, 1, None)[place % 3] for place in range(len(rows))], pa.int32()
    )
    tables = {
        "documents": docs,
        "labels": pa.table(
            {"doc_id": docs["doc_id"], "quality": marks, "toxic": marks}
        ),
        "pages": pa.table(
            {"page_id": docs["doc_id"], "url": docs["source"], "html": docs["text"]}
        ),
        "benchmark": pa.table(
            {"item_id": [1, None], "text": [BENCHMARK_ITEM, None]}
        ).slice(0, len(rows)),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpora(tmp_path_factory, data_dirs) -> dict[str, str]:
    odd = write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)
    none = write_corpus(tmp_path_factory.mktemp("no"), [])
    return {"sample": data_dirs["sample"], "odd": odd, "none": none}


@pytest.fixture(scope="module")
def results(spark, corpora, run_ahead):
    def run(data: str, name: str) -> pa.Table:
        return QUERIES[name](spark, corpora[data]).toArrow()

    started = run_ahead(test_a_query_gives_a_whole_row_for_each_input_row, run)

    def result(data: str, name: str) -> pa.Table:
        case = started.get(
            f"{test_a_query_gives_a_whole_row_for_each_input_row.__name__}[{data}-{name}]"
        )
        return case.result() if case else run(data, name)

    return result


@pytest.fixture
def sql(corpora, results):
    """Run SQL on the sample tables, with a query's result as ``found``."""

    def run(name: str, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in ("documents", "labels", "pages", "benchmark"):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{corpora['sample']}/{table}.parquet'"
                )
            connection.register("found", results("sample", name))
            return pa.table(connection.sql(statement))

    return run


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "none"])
def test_a_query_gives_a_whole_row_for_each_input_row(corpora, results, data, name):
    found = results(data, name)
    table = "pages" if name == "page_main_texts" else "documents"
    ids = pq.read_table(f"{corpora[data]}/{table}.parquet").select([0])
    if name != "benchmark_leaks":
        assert_same_rows(found.select([0]), ids)
    may_be_null = {*ids.schema.names, "component_id", "url", "source", "grown_shard"}
    assert (
        not found.to_pandas()
        .drop(columns=may_be_null, errors="ignore")
        .isna()
        .any(axis=None)
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("near_duplicate_classes", stated_results.NEAR_DUPLICATE_CLASSES_SQL),
        ("quality_verdicts", stated_results.TEXT_COUNTS_SQL),
    ],
    ids=["classes", "counts"],
)
def test_exact_columns_equal_their_sql(sql, results, name, statement):
    expected = sql(name, statement)
    assert_same_rows(results("sample", name).select(expected.schema.names), expected)


@pytest.mark.parametrize(
    ("name", "is_right", "among", "least"),
    [
        ("document_languages", "lang_pred = lang", "true", 0.97),
        ("quality_scores", "predicted = 1", "quality = 1", 0.97),
        ("quality_scores", "predicted = 0", "quality = 0", 0.9),
        ("toxicity_scores", "predicted = 1", "toxic = 1", 0.85),
        ("toxicity_scores", "predicted = 0", "toxic = 0", 0.97),
    ],
)
def test_held_out_documents_are_classified_rightly(sql, name, is_right, among, least):
    joined = "found JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    assert (
        sql(
            name,
            f"SELECT avg(({is_right})::INT) FROM {joined} WHERE held_out AND {among}",
        )[0][0].as_py()
        >= least
    )


def test_the_leaks_are_the_documents_that_quote_an_item(sql, results):
    quoting = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(upper(d.text), upper(b.text))"
    assert_same_rows(
        results("sample", "benchmark_leaks").select([0, 1]),
        sql("benchmark_leaks", quoting),
    )


def test_the_command_line_writes_a_result_and_passes_options_on(
    spark, corpora, tmp_path
):
    main(
        [
            "document_token_counts",
            f"--data={corpora['odd']}",
            f"--output={tmp_path}/out",
            f"--cache={tmp_path}/cache",
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == len(EDGE_CASE_ROWS)
    assert list(tmp_path.glob("cache/*/counts-*"))


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path, settings):
    clean = [
        (seed, prose(seed, 200), "aa", "one" if seed % 3 else "two")
        for seed in range(60)
    ]
    unwanted = [
        prose(60).upper(),
        prose(1, 200),
        apply_random_edits(prose(2, 200), 0, 2),
        f"{prose(63, 200)} {BENCHMARK_ITEM}",
    ]
    rows = [
        *clean,
        clean[0],
        *((60 + place, text, "aa", "one") for place, text in enumerate(unwanted)),
        *EDGE_CASE_ROWS,
    ]
    folder = write_corpus(tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMNS]
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids[name] = values(docs, "doc_id")

    assert ids["quality_rules"] == [0, *range(60), 61, 62, 63]
    assert ids["near_duplicates"] == [*range(60), 63]
    assert ids["decontamination"] == list(range(60))
    assert ids["sharding"] == ids["source_mixing"]
    assert values(docs.groupBy("source").count(), "source", "count") == [
        ("one", 20),
        ("two", 40),
    ]
    # The whole run must give the same rows where no table is small enough to broadcast.
    settings(
        {
            BROADCAST_BYTES.key: 0,
            ROWS_PER_TASK.key: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert set(corpus_pipeline.run(spark, folder).collect()) == set(docs.collect())


@pytest.mark.parametrize("data", ["odd", "none"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_a_stage_passes_on_only_rows_that_it_was_given(spark, corpora, name, data):
    docs = spark.read.parquet(f"{corpora[data]}/documents.parquet")
    passed = dict(corpus_pipeline.STAGES)[name](spark, docs, corpora[data]).collect()
    assert {row[: len(docs.columns)] for row in passed} <= set(
        map(tuple, docs.collect())
    )
