import pytest

from tsrisk import cli


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_missing_model_returns_error_exit_code_and_logs_message(tmp_path, caplog):
    assert cli.main(["risk_scores", "--data-dir", str(tmp_path)]) == 1
    assert "model artifact" in caplog.text
