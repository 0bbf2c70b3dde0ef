"""Every subcommand, on a few made-up documents and chat turns."""

import pytest

from millrace.cli import main
from millrace.llm.commands import COMMANDS
from tests.llm.corpora import corpus, make_text, table
from tests.support import run_actions_concurrently, settings

# Each job's further arguments, and the number of rows that it writes.
CASES = {
    "filter-quality": ("{docs}", 3),
    "dedup-lines": ("{docs} --min-documents 2", 4),
    "dedup-documents": ("{docs} --threshold 0.9", 3),
    "dedup-passages": ("{docs} --window 50", 4),
    "find-leaks": ("{docs} --benchmark {others} --edit-rate 0", 4),
    "find-licenses": ("{docs}", 4),
    "score-toxicity": ("{docs} --labels {others}", 4),
    "identify-languages": ("{docs} --examples {docs}", 4),
    "mix": ("{docs} --weight web=1 --share 2", 6),
    "format-pairs": ("{others} {others}", 1),
}


@pytest.mark.slow
def test_every_job_writes_its_rows(spark, tmp_path):
    places = {name: f"{tmp_path}/{name}" for name in ("docs", "others")}
    corpus(
        spark,
        [
            (1, make_text(1, 40)),
            (2, make_text(2, 40)),
            (3, make_text(2, 40)),
            (4, None),
        ],
    ).write.parquet(places["docs"])
    schema = "doc_id bigint, toxic int, item_id bigint, conv_id bigint, turn int, role string, text string"
    table(spark, [(1, 1, 1, 1, 0, "user", "hello")], schema).write.parquet(
        places["others"]
    )

    def run(job):
        line = f"{job} {CASES[job][0]} --output {tmp_path}/{job}".format(**places)
        return lambda: (
            main(line.split(), COMMANDS),
            spark.read.parquet(f"{tmp_path}/{job}").count(),
        )

    # The command line sets its own time zone on the session that it joins.
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        outcomes = run_actions_concurrently(
            {
                job: run(job)
                for job in (command.__name__.replace("_", "-") for command in COMMANDS)
            }
        )
    assert {job: outcome.result() for job, outcome in outcomes.items()} == {
        job: (0, CASES[job][1]) for job in CASES
    }
