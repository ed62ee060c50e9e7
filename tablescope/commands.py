"""CLI subcommands. Each one translates its command-line arguments into a call to a single job."""

import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.clustering.hdbscan import DensitySettings
from tablescope.features.word_vectors import WordVectors
from tablescope.finance.frontier import compute_efficient_frontier
from tablescope.finance.panel import Phases, ReturnPanel
from tablescope.finance.prices import PriceStore
from tablescope.finance.weights import get_basket_members
from tablescope.functions.dates import DateRange
from tablescope.jobs import clustering, file_summaries, regression, sentiment
from tablescope.jobs.backtest import run_backtest
from tablescope.jobs.flashcards import make_decks, make_phrase_decks
from tablescope.jobs.orders import ingest_orders
from tablescope.jobs.price_sheets import import_price_sheets
from tablescope.jobs.reconciliation import NameFile, reconcile_files
from tablescope.jobs.sales import load_deal_batches
from tablescope.jobs.statements import VIEWS, compare_peer_groups, make_sheets
from tablescope.jobs.typed_import import Cast, import_json_dump, import_records
from tablescope.operators.matching import DEFAULT_THRESHOLD
from tablescope.plans.index import discover_reports
from tablescope.regression.breeding import SearchSettings
from tablescope.regression.formulas import to_text
from tablescope.sources.files import read_file
from tablescope.sources.jdbc import Connection
from tablescope.sources.tables import load_table
from tablescope.sources.views import run_sql
from tablescope.streaming.closes import DrawdownStream
from tablescope.streaming.feeds import FileStreamSource, await_all
from tablescope.streaming.orders import OrderMetricsStream
from tablescope.streaming.reviews import ReviewSentimentStream, ReviewWordsStream
from tablescope.text.calibrated import CalibratedModel
from tablescope.text.documents import PageRange
from tablescope.text.pages import Rule
from tablescope.text.phrases import SIGNIFICANCE_THRESHOLD, mine_phrases
from tablescope.text.sentiment import ModelLoader
from tablescope.text.word_model import WordModel


def report(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a built-in report on a directory of the standard tables."""
    reports = discover_reports()
    if name not in reports:
        raise ValueError(
            f"There is no report {name!r}; choose among {', '.join(sorted(reports))}"
        )
    return reports[name](spark, tables)


def sql(
    spark: SparkSession, text: str, *, tables: Sequence[str], ignore_case: bool = False
) -> DataFrame:
    """Run SQL on files, each given as NAME=PATH."""
    views = {
        name: read_file(spark, path)
        for name, path in _parse_assignments(tables).items()
    }
    return run_sql(spark, views, text, ignore_case=ignore_case)


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the numeric columns of CSV files."""
    return file_summaries.describe_file(spark, folder)


def summarize(
    spark: SparkSession,
    folder: str,
    *,
    fields: Sequence[str],
    keys: Sequence[str],
    values: Sequence[str],
    aggregates: Sequence[str] = ("avg", "max"),
    where: str = "true",
    set_aside: str | None = None,
) -> DataFrame:
    """Filter, group and rank the rows of CSV files.

    Fields are NAME=TYPE, where TYPE is int, float, bool or string. A malformed row raises an error unless
    --set-aside specifies a quarantine directory.
    """
    return file_summaries.summarize_file(
        spark,
        folder,
        _parse_assignments(fields),
        where,
        keys,
        values,
        aggregates,
        set_aside,
    )


def import_typed(
    spark: SparkSession,
    lines: str,
    column: str,
    output: str,
    *,
    fields: Sequence[str],
    casts: Sequence[str] = (),
) -> DataFrame:
    """Parse a file's column of raw CSV records and write it as a typed table.

    Each cast is NEW=FIELD:TYPE and adds a column only if every value can be cast.
    """
    parsed_casts = {
        name: Cast(*cast.rpartition(":")[::2])
        for name, cast in _parse_assignments(casts).items()
    }
    return import_records(read_file(spark, lines), column, fields, parsed_casts, output)


def import_prices(
    spark: SparkSession, folder: str, output: str, *, date_format: str = "yyyy-MM-dd"
) -> DataFrame:
    """Import wide CSV files with a date column and one column per ticker into a single price table."""
    return import_price_sheets(spark, folder, date_format, output)


def import_json(
    spark: SparkSession, dump: str, output: str, *, fields: str | None = None
) -> DataFrame:
    """Import a JSON array file of any size as a table. Fields such as 'id bigint, at timestamp_ntz' override types."""
    return import_json_dump(spark, dump, output, fields)


def load_deals(
    spark: SparkSession, personnel: str, database: str, batches: Sequence[str]
) -> DataFrame:
    """Load deal files into a table in order, enforcing key constraints and quarantining invalid records."""
    return load_deal_batches(
        [read_file(spark, batch) for batch in batches],
        read_file(spark, personnel),
        database,
    )


def reconcile(
    spark: SparkSession,
    source: str,
    source_column: str,
    target: str,
    target_column: str,
    output: str,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    partial: bool = False,
) -> DataFrame:
    """Fuzzy-match names between two files; --partial also matches substrings and word subsets."""
    files = NameFile(source, source_column), NameFile(target, target_column)
    return reconcile_files(spark, *files, output, threshold, partial)


def compare_statements(
    spark: SparkSession,
    baskets: str,
    tables: str,
    output: str,
    *,
    types: Sequence[str] | None = None,
    views: Sequence[str] = tuple(VIEWS),
    sheet_for: int | None = None,
) -> DataFrame:
    """Compare the financial statements of each peer group in a file of baskets."""
    lines = load_table(spark, tables, "statement_lines")
    return compare_peer_groups(
        read_file(spark, baskets), lines, output, types, views, sheet_for
    )


def statement_sheets(
    spark: SparkSession,
    baskets: str,
    tables: str,
    output: str,
    *,
    types: Sequence[str] | None = None,
    views: Sequence[str] = tuple(VIEWS),
    sheet_for: int | None = None,
) -> DataFrame:
    """Pivot each peer group's statements to one column per company."""
    lines = load_table(spark, tables, "statement_lines")
    return make_sheets(
        read_file(spark, baskets), lines, output, types, views, sheet_for
    )


def backtest(
    spark: SparkSession,
    baskets: str,
    tables: str,
    output: str,
    *,
    analysis_start: str = str(Phases.analysis.start),
    analysis_end: str = str(Phases.analysis.end),
    backtest_start: str = str(Phases.backtest.start),
    backtest_end: str = str(Phases.backtest.end),
) -> DataFrame:
    """Fit and backtest seven strategies for each portfolio in a file of baskets."""
    phases = Phases(
        DateRange.of(analysis_start, analysis_end),
        DateRange.of(backtest_start, backtest_end),
    )
    market_tables = (
        load_table(spark, tables, name)
        for name in ("daily_closes", "factor_days", "listings")
    )
    return run_backtest(read_file(spark, baskets), *market_tables, output, phases)


def frontier(
    spark: SparkSession,
    baskets: str,
    tables: str,
    *,
    analysis_start: str = str(Phases.analysis.start),
    analysis_end: str = str(Phases.analysis.end),
    points: int = 11,
) -> DataFrame:
    """Compute the efficient frontier of each portfolio in a file of baskets."""
    period = DateRange.of(analysis_start, analysis_end)
    panel = ReturnPanel.build(
        load_table(spark, tables, "daily_closes"), Phases(period, period)
    )
    return compute_efficient_frontier(
        get_basket_members(read_file(spark, baskets), panel), panel.analysis, points
    )


def merge_prices(spark: SparkSession, downloads: str, store: str) -> DataFrame:
    """Merge a Parquet batch of downloaded closing prices into a stored price table."""
    price_store = PriceStore(spark, store)
    price_store.merge(spark.read.parquet(downloads))
    return price_store.read()


def intake_orders(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Validate order messages and write accepted and rejected records separately."""
    return ingest_orders(read_file(spark, feed), output)


def score_file(
    spark: SparkSession,
    folder: str,
    column: str,
    output: str,
    *,
    model: str | None = None,
    rated: str | None = None,
) -> DataFrame:
    """Report the sentiment of the reviews in CSV files.

    Pass --model with a MODULE:FUNCTION model loader, or --rated to train on a file with columns review and stars.
    """
    return sentiment.report_file_sentiment(
        spark, folder, column, _resolve_model_loader(spark, model, rated), output
    )


def score_database(
    spark: SparkSession,
    settings: str,
    query: str,
    column: str,
    output: str,
    *,
    split_on: str | None = None,
    model: str | None = None,
    rated: str | None = None,
) -> DataFrame:
    """Report the sentiment of the reviews returned by a database query.

    The settings file has one NAME=VALUE JDBC option per line and must include url. See score-file for model options.
    """
    options = _parse_assignments(
        [line for line in Path(settings).read_text().splitlines() if line]
    )
    connection = Connection(options.pop("url"), options)
    load_model = _resolve_model_loader(spark, model, rated)
    return sentiment.report_database_sentiment(
        spark, connection, query, column, load_model, output, split_on
    )


def score_pages(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    site_rules: str | None = None,
    model: str | None = None,
    rated: str | None = None,
) -> DataFrame:
    """Report the sentiment of the reviews on saved web pages.

    Site rules are a list referenced as MODULE:NAME. See score-file for model options.
    """
    rules: Sequence[Rule] = pkgutil.resolve_name(site_rules) if site_rules else ()
    return sentiment.report_page_sentiment(
        read_file(spark, pages),
        rules,
        _resolve_model_loader(spark, model, rated),
        output,
    )


def train_sentiment(
    spark: SparkSession, reviews: str, key: str, text: str, rating: str, output: str
) -> DataFrame:
    """Train and save a calibrated sentiment model, evaluate it on a holdout set, and score all reviews."""
    return sentiment.train_sentiment(
        read_file(spark, reviews), key, text, rating, output
    )


def apply_sentiment(
    spark: SparkSession, reviews: str, text: str, model: str
) -> DataFrame:
    """Predict review sentiment and probabilities using a model saved by train-sentiment."""
    return CalibratedModel.load(spark, model).transform(read_file(spark, reviews), text)


def embed(
    spark: SparkSession,
    texts: str,
    text: str,
    encoder: str,
    *,
    learn: bool = False,
    size: int = 32,
) -> DataFrame:
    """Embed each text with a saved encoder, optionally fitting the encoder on those texts first."""
    df = read_file(spark, texts)
    if learn:
        WordVectors.fit(df, text, size).save(encoder)
    return WordVectors.load(spark, encoder).transform(df, text)[0]


def key_phrases(
    spark: SparkSession,
    texts: str,
    text: str,
    *,
    min_frequency: int = 5,
    min_score: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """List phrases whose words co-occur significantly more often than by chance, highest score first."""
    return mine_phrases(
        read_file(spark, texts), text, min_frequency, min_score
    ).orderBy(F.desc("score"), "phrase")


def phrase_cards(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    deck_name: str = "Deck",
    separator: str = ".",
    mask_rate: float = 0.1,
) -> DataFrame:
    """Build flashcard decks that mask the key phrases in a file with columns doc_id and text."""
    return make_phrase_decks(
        read_file(spark, docs), output, deck_name, separator, mask_rate
    )


def flashcards(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    deck_name: str = "Deck",
    first_page: int = 1,
    last_page: int = 2**31 - 1,
    separator: str = ".",
    mask_rate: float = 0.1,
) -> DataFrame:
    """Build a flashcard deck for each document in a file with columns doc_id, page_no and text."""
    page_range = PageRange(first_page, last_page)
    return make_decks(
        read_file(spark, pages), output, deck_name, page_range, separator, mask_rate
    )


def cluster(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    text: Sequence[str] = (),
    numeric_size: int = 0,
    categorical_size: int = 10,
    text_size: int = 50,
    unscaled: bool = False,
    max_terms: int = 20_000,
    ngrams: Sequence[int] = (1, 2),
    encoder: str | None = None,
    learn_encoder: bool = False,
    mapped: Sequence[str] = (),
    method: str = "kmeans",
    k: int = 5,
    radius: float = 0.5,
    min_samples: int | None = None,
    min_cluster_size: int | None = None,
    selection_epsilon: float = 0.0,
    metric: str = "euclidean",
) -> DataFrame:
    """Cluster the rows of CSV files.

    A size of 0 disables dimensionality reduction for that feature type. --ngrams takes the minimum and maximum
    length, and --encoder takes a MODULE:FUNCTION loader. Feature types listed in --mapped (numeric or text) are
    reduced with a neighbour-preserving embedding instead of a linear projection.
    """
    features = clustering.FeatureChoice(
        numeric, categorical, text, numeric_size, categorical_size, text_size
    )
    features = replace(
        features,
        unscaled=unscaled,
        max_terms=max_terms,
        ngrams=(min(ngrams), max(ngrams)),
    )
    features = replace(
        features, load_encoder=pkgutil.resolve_name(encoder) if encoder else None
    )
    features = replace(features, learned=learn_encoder, mapped=mapped)
    density_settings = DensitySettings(
        min_cluster_size, min_samples, selection_epsilon, metric
    )
    settings = clustering.Method(
        method,
        k,
        radius,
        min_samples or clustering.Method.min_samples,
        density_settings,
    )
    return clustering.cluster_file(spark, folder, output, features, settings)


def map_rows(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    text: Sequence[str] = (),
    size: int = 2,
    metric: str = "cosine",
    seed: int = 42,
) -> DataFrame:
    """Compute a low-dimensional, neighbour-preserving embedding of the rows of CSV files."""
    features = clustering.FeatureChoice(numeric, categorical, text)
    return clustering.map_file(spark, folder, output, features, size, metric, seed)


def find_formula(
    spark: SparkSession,
    folder: str,
    target: str,
    output: str,
    *,
    features: Sequence[str],
    population: int = SearchSettings.population,
    generations: int = SearchSettings.generations,
    tournament: int = SearchSettings.tournament,
    seed: int = 42,
) -> DataFrame:
    """Run symbolic regression on CSV files to find a short formula for the target column."""
    settings = SearchSettings(
        population=population, generations=generations, tournament=tournament, seed=seed
    )
    return regression.search_file(spark, folder, features, target, output, settings)


def rank_features(
    spark: SparkSession,
    folder: str,
    target: str,
    output: str,
    *,
    variables: Sequence[str] | None = None,
    key: str | None = None,
    train_share: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Rank the columns of CSV files (all by default) by how well they predict the target column."""
    return regression.rank_file_features(
        spark, folder, variables, target, output, key, train_share, seed
    )


def validate_formula(
    spark: SparkSession,
    folder: str,
    target: str,
    output: str,
    *,
    variables: Sequence[str],
    key: str | None = None,
    train_share: float = 0.8,
    operations: Sequence[str] = regression.HOLDOUT_SEARCH.operations,
    population: int = regression.HOLDOUT_SEARCH.population,
    generations: int = regression.HOLDOUT_SEARCH.generations,
    tournament: int = regression.HOLDOUT_SEARCH.tournament,
) -> DataFrame:
    """Fit a formula on a training split of CSV files and evaluate it on the holdout set."""
    search_params = {
        "population": population,
        "generations": generations,
        "tournament": tournament,
    }
    settings = replace(
        regression.HOLDOUT_SEARCH, operations=operations, **search_params
    )
    result = regression.search_with_holdout(
        spark, folder, variables, target, output, key, train_share, settings
    )
    return result.test_metrics.withColumn("formula", F.lit(to_text(result.model)))


def fit_neuron(
    spark: SparkSession,
    rows: str,
    target: str,
    output: str,
    *,
    features: Sequence[str],
    key: str,
    learning_rate: float = 0.01,
    iterations: int = 1_000,
) -> DataFrame:
    """Train a ReLU regression model (non-negative predictions) and evaluate it on a holdout set."""
    df = read_file(spark, rows)
    result = regression.fit_relu_with_holdout(
        df, features, target, key, output, learning_rate, iterations
    )
    return result.test_metrics


def stream_orders(
    spark: SparkSession, feed: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update spending per user; with a trigger interval such as '1 minute', run until stopped."""
    stream = OrderMetricsStream(spark, folder)
    await_all(stream.start(FileStreamSource(feed, interval=every)))
    return stream.users()


def stream_closes(
    spark: SparkSession, feed: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update each symbol's return and drawdown."""
    stream = DrawdownStream(spark, folder)
    await_all(stream.start(FileStreamSource(feed, interval=every)))
    return stream.symbols()


def stream_words(
    spark: SparkSession, feed: str, folder: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update word counts per star rating."""
    stream = ReviewWordsStream(spark, folder)
    await_all(stream.start(FileStreamSource(feed, interval=every)))
    return stream.counts()


def stream_sentiment(
    spark: SparkSession,
    feed: str,
    folder: str,
    *,
    model: str | None = None,
    rated: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score reviews as they arrive. The first run requires a model; see score-file for model options."""
    stream = ReviewSentimentStream(spark, folder)
    await_all(
        stream.start(
            FileStreamSource(feed, interval=every),
            _fit_word_model(spark, rated) if rated else model,
        )
    )
    return stream.scored()


COMMANDS = (
    report,
    sql,
    describe,
    summarize,
    import_typed,
    import_prices,
    import_json,
    load_deals,
    reconcile,
    compare_statements,
    statement_sheets,
    backtest,
    frontier,
    merge_prices,
    intake_orders,
    score_file,
    score_database,
    score_pages,
    train_sentiment,
    apply_sentiment,
    embed,
    key_phrases,
    phrase_cards,
    flashcards,
    cluster,
    map_rows,
    rank_features,
    find_formula,
    validate_formula,
    fit_neuron,
    stream_orders,
    stream_closes,
    stream_words,
    stream_sentiment,
)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    if not all("=" in assignment for assignment in assignments):
        raise ValueError("Expected entries of the form NAME=VALUE")
    return dict(assignment.split("=", 1) for assignment in assignments)


def _fit_word_model(spark: SparkSession, rated: str) -> WordModel:
    return WordModel.fit(read_file(spark, rated), "review", "stars")


def _resolve_model_loader(
    spark: SparkSession, model: str | None, rated: str | None
) -> ModelLoader:
    if (model is None) == (rated is None):
        raise ValueError("Give either --model or --rated")
    return pkgutil.resolve_name(model) if model else _fit_word_model(spark, rated).load
