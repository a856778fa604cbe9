import pytest
from pyspark.errors import AnalysisException

from ledgerloom.llm.cli import COMMANDS, main


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_writes_output_and_refuses_to_overwrite(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.cli.build_session", lambda master: spark)
    # These turns are synthetic test data.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    turns_df = frame("conv_id bigint, turn bigint, role string, text string", turns)
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    command = [
        "chat",
        "--source-dir",
        str(tmp_path),
        "--output",
        f"{tmp_path}/examples",
    ]
    assert main(command) == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)
    (example,) = spark.read.parquet(f"{tmp_path}/examples").collect()
    assert example.text == "<s>[INST]Hi[/INST][REPLY]Hello</s>"
