"""Operators that write files directly must not lose or duplicate rows when a failed task is retried."""

from leafline.llm.decontamination import detect_contamination
from leafline.llm.phrase_index import PhraseIndex
from leafline.llm.tables import read_table
from leafline.llm.warc import normalise_archives, read_records, write_archives
from tests.support import read_table_records


def test_archives_contain_each_page_once_after_task_retries(
    spark, tiny_dir, tmp_path, dying
):
    archives_df = write_archives(
        dying(read_table(spark, tiny_dir, "pages")), str(tmp_path / "streams")
    )
    normalise_archives(dying(archives_df), str(tmp_path / "seekable"))
    actual = read_records(spark, str(tmp_path / "seekable")).select("page_id").collect()
    assert sorted(actual) == sorted(
        (page["page_id"],) for page in read_table_records(tiny_dir, "pages")
    )


def test_index_contains_each_document_once_after_task_retries(
    spark, tiny_dir, tmp_path, dying
):
    docs_df = read_table(spark, tiny_dir, "documents")
    benchmark_df = read_table(spark, tiny_dir, "benchmark")
    baseline_index = PhraseIndex.build(docs_df, str(tmp_path / "a"))
    retried_index = PhraseIndex.build(dying(docs_df), str(tmp_path / "b"))
    assert sorted(
        detect_contamination(retried_index, benchmark_df).collect()
    ) == sorted(detect_contamination(baseline_index, benchmark_df).collect())
