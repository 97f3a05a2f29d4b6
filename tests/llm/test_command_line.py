from logweir.llm.__main__ import main
from logweir.llm.corpus import read_documents


def test_tokens_command_writes_one_row_per_document(spark, sample_dir, work_dir):
    main(["tokens", "--data-dir", sample_dir, "--output", work_dir])
    assert (
        spark.read.parquet(work_dir).count()
        == read_documents(spark, sample_dir).count()
    )
