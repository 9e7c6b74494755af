"""The command line runs named jobs."""

from shopstream.__main__ import main


def test_job_command_prints_result(spark, data_dir, capsys):
    main(["job", "record_count", "--tables", f"{data_dir}/sf0.001"])
    assert "1300" in capsys.readouterr().out


def test_dashboard_command_prints_panels(spark, data_dir, capsys):
    main(["dashboard", "--tables", f"{data_dir}/sf0.001", "--rounds", "1"])
    out = capsys.readouterr().out
    assert "== kpis" in out and "== recent_orders" in out
