"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricestrata import defaults
from pricestrata.models.boosting import StoppingCriteria
from pricestrata.models.linear import LinearModel, model_in_use
from pricestrata.models.search import SearchPlan, trial_table
from pricestrata.models.trees import Ensemble
from pricestrata.operators.gold import GoldRules
from pricestrata.operators.quality import QualityError, raw_price_checks, run_checks
from pricestrata.operators.training import join_features_labels
from pricestrata.plans import ingest, layers, nightly, registry, tables, training
from pricestrata.plans.promotion import promote
from pricestrata.plans.refresh import refresh_layers
from pricestrata.plans.republish import reload_and_republish
from pricestrata.queries.catalog import all_queries
from pricestrata.schemas import KEY_COLUMNS, MissingColumnsError
from pricestrata.session import build_session
from pricestrata.sources import vendor
from pricestrata.sources.csv_files import export_csv
from pricestrata.sources.inputs import InputReader
from pricestrata.sources.scratch import create_local_df
from pricestrata.sources.warehouse import MissingTableError, Warehouse
from pricestrata.streaming import feed, history
from pricestrata.streaming.downloads import stream_downloads

log = logging.getLogger("pricestrata")

_RULES, _SEARCH = GoldRules(), SearchPlan()


def _option(help_text: str, default: object = None, **settings: object) -> dict:
    if default is not None:
        parse = date.fromisoformat if isinstance(default, date) else type(default)
        settings |= {"default": default, "type": parse}
        help_text += " (default: %(default)s)"
    return {"help": help_text, **settings}


_OPTIONS = {
    "--warehouse": _option("folder of the warehouse", required=True),
    "--data": _option("folder of the input tables"),
    "--landed": _option(
        "read downloads from FOLDER/ticker=<symbol>/*.csv", metavar="FOLDER"
    ),
    "--tickers": _option("tickers to load instead of the listed securities", nargs="+"),
    "--start": _option("first date to load", defaults.BACKFILL_START),
    "--end": _option("first date not to load", defaults.BACKFILL_END),
    "--run-id": _option(
        "names the run; give the same name to resume it", required=True
    ),
    "--strict": _option("fail if any check does", action="store_true"),
    "--sigmas": _option("deviations at which prices are clipped", defaults.CLIP_SIGMAS),
    "--benchmark": _option("ticker that stocks are measured against", _RULES.benchmark),
    "--horizon": _option("bars in a forward return", _RULES.horizon),
    "--threshold": _option("excess return that counts as a hit", _RULES.threshold),
    "--trials": _option("settings to try", _SEARCH.trials),
    "--round-limit": _option("most trees in a model", _SEARCH.budget.round_limit),
    "--patience": _option(
        "trees without improvement before stopping", _SEARCH.budget.patience
    ),
    "--seed": _option("seed of the search and of the sampling in trees", _SEARCH.seed),
    "--bins": _option(
        "bins per feature among which trees choose their splits", _SEARCH.bins
    ),
    "--boosted": _option(
        "use the newest boosted model, not the one in use", action="store_true"
    ),
    "--features": _option("Parquet table of ticker, date and features", required=True),
    "--out": _option("folder of the CSV export", required=True),
    "--interval": _option(
        "keep running, with a batch every INTERVAL, such as '5 minutes'"
    ),
    "--rows": _option("rows to print", 20),
    "--save": _option("write the whole result as Parquet to this new folder"),
    "statement": _option("a Spark SQL query"),
    "name": _option("one of: %(choices)s", choices=list(all_queries()), metavar="name"),
}
_SOURCE_OPTIONS = ("--data", "--landed", "--tickers", "--start", "--end")
_TUNING_OPTIONS = ("--trials", "--round-limit", "--patience", "--seed", "--bins")
_GOLD_OPTIONS = ("--benchmark", "--horizon", "--threshold")


class UsageError(ValueError):
    """Raised when an option required by the job is missing."""


@dataclass(frozen=True)
class RunContext:
    """The SparkSession, parsed CLI options, and job dependencies derived from them."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse at the ``--warehouse`` path."""
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def inputs(self) -> InputReader:
        """The reader for the input tables under ``--data``."""
        if self.options.data is None:
            raise UsageError("this needs --data")
        return InputReader(self.spark, self.options.data)

    @property
    def source(self) -> tuple[DataFrame, DataFrame | None, date, date]:
        """The vendor downloads, optional ticker filter, and start and end dates to load."""
        options = self.options
        if options.landed:
            downloads = vendor.read_landed_files(self.spark, options.landed)
        else:
            downloads = self.inputs.read("vendor_files")
        if options.tickers:
            tickers = create_local_df(self.spark, zip(options.tickers), "ticker string")
        else:
            tickers = self.inputs.read("securities") if options.data else None
        return downloads, tickers, options.start, options.end

    @property
    def rules(self) -> GoldRules:
        """The labeling configuration for the gold layer."""
        options = self.options
        return GoldRules(
            options.benchmark, horizon=options.horizon, threshold=options.threshold
        )

    @property
    def model(self) -> LinearModel:
        """The warehouse's serving linear model, falling back to the one in the input tables."""
        serving_model = registry.load_serving_linear(self.warehouse.snapshot())
        return serving_model or model_in_use(self.inputs.read("linear_models"))

    @property
    def model_in_use(self) -> LinearModel | Ensemble:
        """The model selected by the latest promotion, or :attr:`model` if none has run."""
        snapshot = self.warehouse.snapshot()
        return (
            registry.load_active_model(snapshot)
            if snapshot.exists(tables.MODEL_VERSIONS)
            else self.model
        )

    @property
    def plan(self) -> SearchPlan:
        """The hyperparameter search configuration for boosted trees."""
        options = self.options
        stopping = StoppingCriteria(options.round_limit, options.patience)
        return SearchPlan(
            options.trials, budget=stopping, seed=options.seed, bins=options.bins
        )

    def deliver(self, result: DataFrame) -> None:
        """Write ``result`` as Parquet if ``--save`` is set; otherwise show its first rows."""
        if self.options.save:
            result.write.parquet(self.options.save)
        else:
            result.show(self.options.rows, truncate=False)


_COMMANDS: dict[str, tuple[Callable[[RunContext], None], Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable:
    def register(job: Callable[[RunContext], None]) -> Callable[[RunContext], None]:
        _COMMANDS[name] = job, options
        return job

    return register


@_register_command("ingest", "--warehouse", *_SOURCE_OPTIONS)
def _ingest(run: RunContext) -> None:
    """Overwrite the raw table with the bars from the vendor downloads."""
    ingest.backfill_raw(run.warehouse, *run.source)


@_register_command("append", "--warehouse", "--run-id", *_SOURCE_OPTIONS)
def _append(run: RunContext) -> None:
    """Append the downloaded bars to the raw table. Idempotent per run id."""
    ingest.append_raw(run.warehouse, vendor.read_bars(*run.source), run.options.run_id)


@_register_command("reload", "--warehouse", *_SOURCE_OPTIONS)
def _reload(run: RunContext) -> None:
    """Overwrite only the date ranges of the raw table that the downloads cover."""
    ingest.replace_ranges(run.warehouse, vendor.read_bars(*run.source))


@_register_command("republish", "--warehouse", "--out", *_SOURCE_OPTIONS)
def _republish(run: RunContext) -> None:
    """Reload the downloaded date ranges, then rebuild all layers and the importance report."""
    reload_and_republish(
        run.warehouse, vendor.read_bars(*run.source), run.model, run.options.out
    )


@_register_command("unlisted", "--warehouse")
def _list_unreferenced_folders(run: RunContext) -> None:
    """List folders no longer referenced by any table, for a retention job to delete."""
    warehouse = run.warehouse
    for folder in warehouse.unlisted_folders(*warehouse.snapshot().tables()):
        print(warehouse.root.path_of(folder))


@_register_command("import-raw", "--warehouse", "--data")
def _import_raw(run: RunContext) -> None:
    """Overwrite the raw table with the raw_prices input table."""
    run.warehouse.replace(tables.RAW, run.inputs.read_as_stored("raw_prices"))


@_register_command("check", "--warehouse", "--strict")
def _check_quality(run: RunContext) -> None:
    """Run data quality checks on the raw layer, including streamed bars."""
    raw_df = layers.read_raw_bars(run.warehouse.snapshot())
    run_checks(raw_df, raw_price_checks(), run.options.strict).show()


@_register_command("bronze", "--warehouse")
def _build_bronze(run: RunContext) -> None:
    """Build the bronze table from the raw layer."""
    layers.build_bronze(run.warehouse)


@_register_command("silver", "--warehouse", "--sigmas")
def _build_silver(run: RunContext) -> None:
    """Build the silver table from bronze."""
    layers.build_silver(run.warehouse, sigmas=run.options.sigmas)


@_register_command("gold", "--warehouse", *_GOLD_OPTIONS)
def _build_gold(run: RunContext) -> None:
    """Build the feature and label tables from silver."""
    layers.build_gold(run.warehouse, rules=run.rules)


@_register_command(
    "rebuild", "--warehouse", "--run-id", *_SOURCE_OPTIONS, *_GOLD_OPTIONS
)
def _rebuild(run: RunContext) -> None:
    """Build all layers from the downloads, skipping those already completed for this run id."""
    layers.rebuild_layers(run.warehouse, run.options.run_id, *run.source, run.rules)
    layers.summarise_layers(run.warehouse.snapshot()).show()


@_register_command("refresh", "--warehouse")
def _refresh(run: RunContext) -> None:
    """Refresh the silver and gold layers from bronze."""
    refresh_layers(run.warehouse)


@_register_command("train-linear", "--warehouse")
def _train_linear(run: RunContext) -> None:
    """Cross-validate the elastic net on the gold tables and save the best model."""
    training.train_baseline(run.warehouse)


@_register_command("train-boosted", "--warehouse", *_TUNING_OPTIONS)
def _train_boosted(run: RunContext) -> None:
    """Tune boosted trees on the gold tables and save the best model."""
    trials = training.train_boosted(run.warehouse, run.plan).trials
    trial_table(run.spark, trials).show(len(trials))


@_register_command("train-on", "--warehouse", "--features", "--out")
def _train_on_table(run: RunContext) -> None:
    """Train, score and explain the elastic net on all columns of any feature table."""
    features = run.spark.read.parquet(run.options.features)
    labels = run.warehouse.read(tables.GOLD_LABELS)
    training.train_on_features(run.warehouse, features, labels, run.options.out)[
        1
    ].show()


@_register_command("promote", "--warehouse", "--data", "--run-id", *_TUNING_OPTIONS)
def _promote(run: RunContext) -> None:
    """Tune linear and boosted challengers and promote the best, champion included. Resumable."""
    promote(run.warehouse, run.options.run_id, run.model_in_use, run.plan)


@_register_command("predict", "--warehouse", "--data", "--boosted")
def _predict(run: RunContext) -> None:
    """Score the full feature history and overwrite the predictions table."""
    snapshot = run.warehouse.snapshot()
    model = registry.load_boosted(snapshot) if run.options.boosted else run.model_in_use
    scored = model.score(snapshot.read(tables.GOLD_FEATURES))
    run.warehouse.replace(
        tables.PREDICTIONS, scored.select(*KEY_COLUMNS, "model_id", "prediction")
    )


@_register_command("explain", "--warehouse", "--data", "--out")
def _explain(run: RunContext) -> None:
    """Write the saved linear model's feature importance as CSV."""
    features = run.warehouse.read(tables.GOLD_FEATURES)
    training.explain_model(run.model, features, run.options.out).show()


@_register_command("weekend", "--warehouse", "--run-id", "--out")
def _retrain_and_explain(run: RunContext) -> None:
    """Retrain the baseline model once per run id and report its feature importance."""
    _, importance = training.run_weekend_retraining(
        run.warehouse, run.options.run_id, run.options.out
    )
    importance.show()


@_register_command("score", "--warehouse", "--data")
def _score(run: RunContext) -> None:
    """Merge the nightly feed, refresh the layers and score the tickers in the feed."""
    nightly.score_feed(
        run.warehouse, run.inputs.read_as_stored("nightly_bars"), run.model
    )


@_register_command("grade", "--warehouse", "--data", "--rows", "--save")
def _grade(run: RunContext) -> None:
    """Merge the nightly feed and publish grades, price targets, explanations and alerts."""
    nightly.grade_run(run.warehouse, run.inputs, run.model)
    run.deliver(nightly.build_scorecard(run.warehouse.snapshot()))


@_register_command("stream-downloads", "--warehouse", "--data", "--start", "--interval")
def _stream_downloads(run: RunContext) -> None:
    """Stream vendor downloads into the raw layer as they arrive."""
    downloads = run.inputs.stream("vendor_files")
    tickers = run.inputs.read("securities")
    start = run.options.start
    interval = run.options.interval
    stream_downloads(
        downloads, run.warehouse, tickers, start, interval
    ).awaitTermination()


@_register_command("stream-latest", "--warehouse", "--data", "--interval")
def _stream_latest(run: RunContext) -> None:
    """Maintain a table with the latest version of each bar in the feed."""
    source = run.inputs.stream("nightly_bars")
    feed.stream_latest_bars(
        source, run.warehouse, run.options.interval
    ).awaitTermination()


@_register_command("stream-quality", "--warehouse", "--data", "--interval")
def _stream_quality(run: RunContext) -> None:
    """Maintain hourly counts of duplicate, invalid and late bars in the feed."""
    source = run.inputs.stream("nightly_bars")
    feed.stream_feed_quality(
        source, run.warehouse, run.options.interval
    ).awaitTermination()


@_register_command("stream-history", "--warehouse", "--data", "--interval")
def _stream_history(run: RunContext) -> None:
    """Merge the feed into bronze as it arrives, updating bounds, scores and labels."""
    source = run.inputs.stream("nightly_bars")
    updaters = (
        history.BoundsUpdater(),
        history.ScoreUpdater(run.model),
        history.LabelUpdater(),
    )
    history.stream_feed_to_bronze(
        source, run.warehouse, updaters, run.options.interval
    ).awaitTermination()


@_register_command("export", "--warehouse", "--out")
def _export(run: RunContext) -> None:
    """Export the gold features and labels as sorted CSV files."""
    snapshot = run.warehouse.snapshot()
    panel = join_features_labels(
        snapshot.read(tables.GOLD_FEATURES), snapshot.read(tables.GOLD_LABELS)
    )
    log.info(
        "exported the panel to %s",
        export_csv(panel, run.options.out, order=KEY_COLUMNS),
    )


@_register_command("sql", "statement", "--warehouse", "--rows", "--save")
def _run_sql(run: RunContext) -> None:
    """Run SQL on the warehouse. Tables are exposed as views, e.g. gold.labels as gold_labels."""
    run.warehouse.snapshot().create_views()
    run.deliver(run.spark.sql(run.options.statement))


@_register_command("query", "name", "--data", "--rows", "--save")
def _run_named_query(run: RunContext) -> None:
    """Run a predefined query on the input tables."""
    run.deliver(all_queries()[run.options.name](run.spark, run.inputs.folder))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="pricestrata")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(
            RunContext(
                SparkSession.getActiveSession() or build_session(options.master),
                options,
            )
        )
    except (QualityError, MissingColumnsError, MissingTableError, UsageError) as error:
        log.error("%s", error)
        return 1
    return 0
