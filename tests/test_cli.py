"""The command-line runner."""

from __future__ import annotations

from folio import cli
from folio.plans import questions

from conftest import rows


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    cli.run(spark, "top_words_in_subject", sf0001, out, params={"subject": "cs", "k": "5"})
    got = rows(spark.read.parquet(out))
    assert got == rows(questions.top_words_in_subject(spark, sf0001, "cs", 5))
    assert len(got) == 5


def test_list(capsys):
    assert cli.main(["--list"]) == 0
    assert "top_words_in_subject:" in capsys.readouterr().out


def test_parameters_take_their_declared_types():
    from folio.plans import graphs

    assert cli._convert(graphs.similar_papers_above_threshold, "threshold", "0.7") == 0.7
    assert cli._convert(questions.top_words_in_subject, "k", "50") == 50
    assert cli._convert(questions.top_words_in_subject, "subject", "q-bio") == "q-bio"
