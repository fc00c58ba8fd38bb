"""End-to-end tests for the corpus pipeline. The toxic phrase is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import replace_words, make_edge_case_rows, random_text

EXTRA_COLUMNS = ("score", "kept", "old_size", "key", "hit", "found")
PASSAGE = random_text(1, 60)
ITEM = random_text(2, 15)
CLEAN, TOXIC = range(100, 160), range(200, 220)


def write_tables(base_dir, rows, labels, items):
    def write_table(name, table_rows, **column_types):
        records = [dict(zip(column_types, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            base_dir / f"{name}.parquet",
        )

    int_type, str_type = pa.int64(), pa.string()
    document_rows = [
        (
            doc_id,
            text,
            "en" if n % 5 else None,
            "src1" if n % 7 else None,
            len(text) if text else None,
            *EXTRA_COLUMNS,
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    extra_types = dict.fromkeys(EXTRA_COLUMNS, str_type)
    write_table(
        "documents",
        document_rows,
        doc_id=int_type,
        text=str_type,
        lang=str_type,
        source=str_type,
        n_chars=int_type,
        **extra_types,
    )
    write_table("labels", labels, doc_id=int_type, toxic=int_type)
    write_table("benchmark", items, item_id=int_type, text=str_type)


@pytest.fixture(scope="module")
def stages(cluster, tmp_path_factory):
    """Run the pipeline and return the input table and each stage's output, keyed by stage name."""
    base_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            doc_id,
            random_text(doc_id, 60) + " you zyxxqoid jabberwock" * (doc_id in TOXIC),
        )
        for doc_id in [*CLEAN, *TOXIC]
    ]
    rows += [
        (1, random_text(3, 200)),
        (2, random_text(3, 200)),
        (3, replace_words(random_text(3, 200), [99])),
    ]
    rows += [
        (4, f"{random_text(5, 30)}:{PASSAGE}"),
        (5, f"{PASSAGE};{random_text(6, 30)}"),
        (7, PASSAGE),
    ]
    rows += [(6, f"{random_text(4, 40)} {ITEM}")]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN[:50], *TOXIC[:15]]]
    write_tables(base_dir, rows + make_edge_case_rows(), labels, [(1, ITEM)])
    corpus_pipeline.run(cluster, str(base_dir), str(base_dir / "out"))
    outputs = {
        name: pq.read_table(base_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": pq.read_table(base_dir / "documents.parquet"), **outputs}


def get_doc_ids(table):
    return set(table["doc_id"].to_pylist())


def test_each_filter_drops_only_expected_documents(stages):
    tables = list(stages.values())
    dropped_ids = [
        get_doc_ids(before) - get_doc_ids(after)
        for before, after in zip(tables, tables[1:-1])
    ]
    assert dropped_ids == [set(TOXIC), {2, 3}, {7, 9007, 9008}, {6}]
    assert stages["near_dedup"]["doc_id"].to_pylist().count(8999) == 1


def test_removes_duplicate_passages_and_updates_n_chars(stages):
    rows = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in stages["suffix_dedup"].to_pylist()
    }
    assert rows[4] == (f"{random_text(5, 30)}:", len(random_text(5, 30)) + 1)
    assert (rows[1][0], rows[9000], rows[9001]) == (
        random_text(3, 200),
        (None, None),
        ("", None),
    )


def test_all_stages_except_last_preserve_schema(stages):
    *filter_tables, mixture = stages.values()
    assert all(table.schema.equals(stages["input"].schema) for table in filter_tables)
    assert all(set(mixture[name].to_pylist()) == {name} for name in EXTRA_COLUMNS)
    assert (
        get_doc_ids(mixture) <= get_doc_ids(filter_tables[-1])
        and min(mixture["taken_tokens"].to_pylist()) > 0
    )


def test_empty_input_returns_empty_mixture(spark, tmp_path):
    write_tables(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
