import pytest

from nightmiles.llm.__main__ import main
from nightmiles.llm.corpus import read_table
from tests.support import data_folder


def test_save_writes_query_result_to_parquet(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    main(["chat_examples", "--source", data_dir, "--save", str(tmp_path / "examples")])
    replies = read_table(spark, data_dir, "conversations").filter("role = 'assistant'")
    assert spark.read.parquet(str(tmp_path / "examples")).count() == replies.count()


def test_help_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out
