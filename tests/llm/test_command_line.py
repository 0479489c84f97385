from tallyleaf.llm.__main__ import main
from tallyleaf.sources.tables import read_table


def test_writes_output_table_named_after_job(spark, small_dir, tmp_path):
    main(["secret_findings", small_dir, str(tmp_path)])
    output_df = read_table(spark, str(tmp_path), "secret_findings")
    assert output_df.count() == read_table(spark, small_dir, "documents").count()
