"""Run one or all pipeline steps on a catalog, or a built-in job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from twinsift import jobs
from twinsift.embeddings import BUILT_IN_EMBEDDINGS, WORD_TOKENS, Embedding
from twinsift.learning.pretrained import create_onnx_embedding
from twinsift.operators.gold_rules import RULES
from twinsift.plans import bronze
from twinsift.plans.analyze import REPORT, analyze
from twinsift.plans.candidates import Search
from twinsift.plans.detect import detect
from twinsift.plans.gold import deduplicate
from twinsift.plans.outcomes import Outcome, finished
from twinsift.plans.run import run_all
from twinsift.plans.thresholds import store_thresholds, with_thresholds
from twinsift.registry import ALL_DIRECTORY_ENTITIES, NUM_RESULTS, Entity
from twinsift.session import build_session
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Lakehouse
from twinsift.sources.schemas import FEED_SCHEMAS

Job = Callable[[SparkSession, str], DataFrame]
Parser = argparse.ArgumentParser
MAX_DISPLAY_ROWS = 200


def get_available_jobs() -> dict[str, Job]:
    """Return the public functions in ``twinsift.jobs``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        module = import_module(f"{jobs.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in get_available_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    else:
        options.action(spark or build_session(), options)


def _set_up(spark: SparkSession, options: argparse.Namespace) -> None:
    bronze.set_up(Lakehouse(spark, options.catalog), options.registry, options.location)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    landing_df = spark.read.load(
        options.landing, options.format, FEED_SCHEMAS["landing_rows"]
    )
    lakehouse = Lakehouse(spark, options.catalog)
    bronze.load_submissions(lakehouse, options.registry, landing_df, options.load_id)


def _insert(spark: SparkSession, options: argparse.Namespace) -> None:
    entities = {entity.name: entity for entity in options.registry}
    if options.entity not in entities:
        raise ValueError(f"The entity must be one of {sorted(entities)}.")
    df = spark.read.load(options.rows, options.format, header=True)
    lakehouse = Lakehouse(spark, options.catalog)
    bronze.insert_rows(
        lakehouse, entities[options.entity], df, options.order_by or df.columns
    )


def _detect(spark: SparkSession, options: argparse.Namespace) -> None:
    search = Search(
        _resolve_embedding(spark, options), options.num_results, options.min_score
    )
    _print_outcomes(detect(_create_lakehouse(spark, options), options.registry, search))


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _create_lakehouse(spark, options)
    outcomes = analyze(lakehouse, options.registry)
    _print_outcomes(outcomes)
    if finished(options.registry, outcomes):
        lakehouse.analysis(REPORT).read().orderBy("entity_name", "threshold").show(
            MAX_DISPLAY_ROWS, False
        )


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _create_lakehouse(spark, options)
    registry = with_thresholds(options.registry, dict(options.threshold))
    store_thresholds(lakehouse, dict(options.threshold))
    _print_outcomes(
        deduplicate(lakehouse, registry, options.rule, options.keep_candidates)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    sources = (
        TableFolder(spark, options.data).available(options.registry)
        if options.data
        else {}
    )
    run_summary = run_all(
        spark,
        options.catalog,
        options.registry,
        dict(options.threshold),
        options.num_results,
        sources=sources,
        embedding=_resolve_embedding(spark, options),
        rule=options.rule,
        location=options.location,
        outside=options.table,
    )
    _print_outcomes(run_summary.outcomes)
    run_summary.layers().show(MAX_DISPLAY_ROWS, truncate=False)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_available_jobs()[options.name]
    job_kwargs = {"catalog": options.catalog} if options.catalog else {}
    if job_kwargs and "catalog" not in inspect.signature(job).parameters:
        raise ValueError(f"The job {options.name} takes no catalog.")
    result = job(spark, options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _print_outcomes(outcomes: Sequence[Outcome]) -> None:
    for result in outcomes:
        print(f"{result.step} {result.entity_name}: {result.outcome}")


def _create_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, options.catalog).reading(*options.table)


def _resolve_embedding(spark: SparkSession, options: argparse.Namespace) -> Embedding:
    if options.model:
        return create_onnx_embedding(spark, options.model, probes=options.probes)
    return BUILT_IN_EMBEDDINGS[options.embedding]


def _registry_file(path: str) -> list[Entity]:
    return [Entity(**settings) for settings in json.loads(Path(path).read_text())]


def _named_threshold(text: str) -> tuple[str, float]:
    name, value = text.split("=")
    return name, float(value)


def _build_parser() -> argparse.ArgumentParser:
    catalog_args, location_args, search_args, rule_args = (
        Parser(add_help=False) for _ in range(4)
    )
    catalog_args.add_argument(
        "--catalog", required=True, help="the catalog that holds the four layers"
    )
    catalog_args.add_argument(
        "--registry",
        type=_registry_file,
        default=ALL_DIRECTORY_ENTITIES,
        help="a JSON list of entities (default: the provider directory)",
    )
    catalog_args.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="CATALOG.SCHEMA.TABLE",
        help="read this entity's table where it lies instead of from bronze",
    )
    location_args.add_argument(
        "--location", help="the folder for layers that have to be created"
    )
    search_args.add_argument(
        "--embedding", choices=BUILT_IN_EMBEDDINGS, default=WORD_TOKENS.name
    )
    search_args.add_argument(
        "--model", help="a folder with model.onnx and tokenizer.json"
    )
    search_args.add_argument(
        "--probes", type=int, help="search a model's vectors approximately"
    )
    search_args.add_argument("--num-results", type=int, default=NUM_RESULTS)
    rule_args.add_argument("--rule", choices=RULES, default="original")
    rule_args.add_argument(
        "--threshold",
        type=_named_threshold,
        action="append",
        default=[],
        metavar="ENTITY=SCORE",
    )

    parser = Parser(prog="twinsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, help_text: str, *parents: Parser
    ) -> Parser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(action=handler)
        return subparser

    add_command(
        "setup",
        _set_up,
        "create the layers and bronze tables",
        catalog_args,
        location_args,
    )
    load_parser = add_command(
        "load", _load, "load raw submissions into bronze", catalog_args
    )
    load_parser.add_argument(
        "--landing", required=True, help="the files that hold the submissions"
    )
    load_parser.add_argument("--format", default="parquet")
    load_parser.add_argument(
        "--load-id", help="repeat a stopped load under its id to finish it"
    )
    insert_parser = add_command(
        "insert", _insert, "append the rows of a file under new keys", catalog_args
    )
    insert_parser.add_argument("--entity", required=True)
    insert_parser.add_argument(
        "--rows", required=True, help="the files that hold the rows"
    )
    insert_parser.add_argument(
        "--format", default="parquet", help="parquet, json, csv (with header), ..."
    )
    insert_parser.add_argument(
        "--order-by", nargs="+", help="the columns that keys follow (default: all)"
    )
    detect_parser = add_command(
        "detect",
        _detect,
        "write silver, index and candidates",
        catalog_args,
        search_args,
    )
    detect_parser.add_argument(
        "--min-score", type=float, help="list only candidates from this score up"
    )
    add_command(
        "analyze", _analyze, "report what each threshold would flag", catalog_args
    )
    gold_parser = add_command(
        "gold", _gold, "write the deduplicated tables", catalog_args, rule_args
    )
    gold_parser.add_argument("--keep-candidates", action="store_true")
    run_parser = add_command(
        "run",
        _run,
        "all steps in one go",
        catalog_args,
        location_args,
        search_args,
        rule_args,
    )
    run_parser.add_argument(
        "--data", help="a folder of NAME.parquet tables to load into bronze first"
    )
    add_command("jobs", None, "list the ready-made jobs")
    job_parser = add_command("job", _job, "run a ready-made job")
    job_parser.add_argument("name", choices=get_available_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="a folder of NAME.parquet tables"
    )
    job_parser.add_argument(
        "--catalog", help="where the job stores its tables (default: a new one)"
    )
    job_parser.add_argument(
        "--output", help="a new folder for the result (default: show some rows)"
    )
    return parser
