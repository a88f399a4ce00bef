"""Command-line interface: ``python -m rarecast COMMAND ...``. Cluster settings come from the Spark configuration."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rarecast.jobs import ingest, profiling, scoring, service, study, training, upkeep
from rarecast.models import shapley
from rarecast.models.boosted import BoostedModel
from rarecast.plans.catalogue import QUERIES
from rarecast.schema import KEY
from rarecast.sources.sinks import read_output, write_table
from rarecast.sources.tables import read_people
from rarecast.streaming import ingest as live_ingest
from rarecast.streaming import service as live_service
from rarecast.streaming.batches import read_stream

LIVE_TABLES = {
    "responses": live_service.answer_requests,
    "daily-bands": live_service.daily_risk_bands,
    "top-risks": live_service.top_risks_per_caller,
    "latest-risks": live_service.latest_risks,
}

LAYOUTS = {"header": ingest.BY_HEADER, "delivery": ingest.AS_DELIVERIES}

ARGUMENTS = {
    "csv": {"help": "a CSV file, or a folder of them"},
    "layout": {
        "help": "read columns by each file's header, or as the twelve of a delivery",
        "choices": LAYOUTS,
    },
    "people": {"help": "a Parquet table of people"},
    "patients": {"help": "a Parquet table of labelled patients"},
    "lines": {"help": "a Parquet archive of delivered lines"},
    "log": {"help": "a Parquet log of scoring requests"},
    "model": {"help": "a model table, such as the one that 'run' writes"},
    "output": {"help": "the folder to write to"},
    "table": {"help": "the table to keep up to date", "choices": LIVE_TABLES},
    "name": {
        "help": "one of the queries listed below",
        "choices": QUERIES,
        "metavar": "name",
    },
    "tables": {"help": "the folder that holds the standard tables"},
    "every": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
}


def run(
    spark: SparkSession, csv: str, output: str, layout: str = "header"
) -> DataFrame:
    """Profile CSV files, train and save the boosted tree model, and rank its features."""
    return training.run_all(spark, csv, output, LAYOUTS[layout])


def load(
    spark: SparkSession, csv: str, output: str, layout: str = "header"
) -> DataFrame:
    """Load CSV files into a typed table and quarantine malformed lines."""
    return ingest.load_files(spark, csv, output, LAYOUTS[layout])


def merge(spark: SparkSession, people: str, lines: str, output: str) -> DataFrame:
    """Upsert archived deliveries into a versioned copy of the patient table."""
    return ingest.merge_deliveries(
        read_people(spark, people), read_output(spark, lines), output
    )


def profile(
    spark: SparkSession, csv: str, output: str, layout: str = "header"
) -> DataFrame:
    """Profile CSV files and write the source tables for the study's charts."""
    return profiling.profile_study(spark, csv, output, LAYOUTS[layout])


def compare(spark: SparkSession, people: str, output: str) -> DataFrame:
    """Tune five classifier families and compare them on held-out patients."""
    return study.compare_families(read_people(spark, people), output)


def winners(spark: SparkSession, people: str, output: str) -> DataFrame:
    """Tune five classifier families, refit the best model of each on all patients, and save them for 'score'."""
    study.keep_winners(read_people(spark, people), output)
    return read_output(spark, f"{output}/settings")


def score(
    spark: SparkSession, model: str, people: str, output: str, csv: str | None = None
) -> DataFrame:
    """Score a table of people, or the CSV files if it is missing, with boosted trees or a study's best models."""
    people_df = _load_people_or_csv(spark, people, csv, output)
    if study.holds_winners(spark, model):
        return write_table(
            study.score_with_winners(model, people_df), f"{output}/scored"
        )
    return scoring.score_table(BoostedModel.load(spark, model), people_df, output)


def dashboard(
    spark: SparkSession, model: str, people: str, output: str, csv: str | None = None
) -> DataFrame:
    """Write the list of highest risks and the risk histogram."""
    people_df = _load_people_or_csv(spark, people, csv, output)
    return scoring.refresh_dashboard(BoostedModel.load(spark, model), people_df, output)


def explain(spark: SparkSession, model: str, people: str, output: str) -> DataFrame:
    """Write each person's Shapley contributions."""
    contributions_df = shapley.compute_contributions(
        BoostedModel.load(spark, model), read_people(spark, people)
    )
    return write_table(
        contributions_df.select(KEY, "feature", "contribution", "base_margin"),
        f"{output}/shapley",
    )


def answer(spark: SparkSession, model: str, log: str, output: str) -> DataFrame:
    """Validate and score logged JSON requests."""
    return service.answer_requests(
        BoostedModel.load(spark, model), read_output(spark, log), output
    )


def drift(spark: SparkSession, log: str, patients: str, output: str) -> DataFrame:
    """Write the daily drift of each request feature relative to the patient table."""
    return write_table(
        upkeep.compute_input_drift(
            read_output(spark, log), read_people(spark, patients)
        ),
        f"{output}/drift",
    )


def calibrate(
    spark: SparkSession, model: str, patients: str, people: str, output: str
) -> DataFrame:
    """Calibrate a model on the patient table and write calibrated risks for the people table."""
    tables = read_people(spark, patients), read_people(spark, people)
    return write_table(
        upkeep.calibrate(BoostedModel.load(spark, model), *tables, output),
        f"{output}/calibrated",
    )


def retrain(
    spark: SparkSession, model: str, patients: str, people: str, output: str
) -> DataFrame:
    """Retrain on the patient table and promote the model to OUTPUT/models if it ranks held-out people better."""
    tables = (
        read_people(spark, patients),
        read_people(spark, people),
        read_output(spark, model),
    )
    return upkeep.retrain_and_promote(*tables, output)


def follow_requests(
    spark: SparkSession,
    table: str,
    model: str,
    log: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update a table from the stream of logged requests."""
    requests = read_stream(spark, log, "score_requests")
    return LIVE_TABLES[table](BoostedModel.load(spark, model), requests, output, every)


def follow_deliveries(
    spark: SparkSession, lines: str, output: str, every: str | None = None
) -> DataFrame:
    """Ingest delivered CSV lines as a stream."""
    return live_ingest.ingest_deliveries(
        read_stream(spark, lines, "patient_csv"), output, every
    )


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query. If an output directory is given, write the result, models and reports to it."""
    accepts_output = "output" in inspect.signature(QUERIES[name]).parameters
    result = (
        QUERIES[name](spark, tables, output)
        if accepts_output
        else QUERIES[name](spark, tables)
    )
    return write_table(result, f"{output}/{name}") if output else result


def _load_people_or_csv(
    spark: SparkSession, people: str, csv: str | None, output: str
) -> DataFrame:
    return read_people(
        spark,
        people,
        partial(ingest.load_files, spark, csv, f"{output}/loaded") if csv else None,
    )


COMMANDS = (
    run,
    load,
    merge,
    profile,
    compare,
    winners,
    score,
    dashboard,
    explain,
    answer,
    drift,
    calibrate,
    retrain,
    follow_requests,
    follow_deliveries,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="rarecast", description="Model a rare outcome on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name, summary = command.__name__.replace("_", "-"), command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            prefix = "" if parameter.default is parameter.empty else "--"
            subparser.add_argument(
                prefix + parameter.name,
                default=argparse.SUPPRESS,
                **ARGUMENTS[parameter.name],
            )

    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = SparkSession.builder.appName(f"rarecast {command.__name__}").getOrCreate()
    command(spark, **arguments).show(truncate=False)
