from crankwatch.llm.__main__ import main
from tests.llm.support import write_corpus
from tests.support import collect_rows


def test_query_writes_output_and_retains_shard_files(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "text")])
    output_args = ["--output", f"{tmp_path}/index", "--files-dir", f"{tmp_path}/shards"]
    main(["shard_index", "--data", data_dir, *output_args], spark)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/index"), "doc_id", "size") == [
        (1, 5)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/shards"), "text", "slot") == [
        ("text", 0)
    ]
