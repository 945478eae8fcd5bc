"""Typed, lazily loaded DataFrames over a source directory, used as the input to all jobs."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from settlekit.domain import COMPLETED, REVERSED, DEFAULT_MATCH_RULE, MatchRule
from settlekit.errors import SourceError
from settlekit.functions.identifiers import (
    file_reference_date,
    is_file_date_between,
    normalize_id,
    trim_to_null,
    upper_code,
)
from settlekit.functions.measures import has_status
from settlekit.functions.times import may_fall_between, utc_date
from settlekit.operators import matching
from settlekit.operators.calendars import is_in_dates
from settlekit.operators.changes import get_current_state
from settlekit.operators.runs import with_run_details, effective_runs
from settlekit.operators.settlements import (
    clean_lines,
    deduplicate_within_date,
    faulty_lines,
    count_lines_per_file,
    valid_lines,
    volume_lines,
    clear_raw_for_valid_lines,
)
from settlekit.operators.skew import (
    HotKeys,
    repartition_unless_skewed,
    find_hot_keys,
    lookup,
)
from settlekit.session import run_concurrently
from settlekit.sources.extracts import read_extract, transaction_log
from settlekit.sources.layouts import (
    EXTRACT_PREFIX,
    TRANSACTION_EXTRACTS,
    TRANSACTIONS,
    get_source_schema,
)
from settlekit.sources.settlement_files import (
    find_settlement_folder,
    read_settlement_files,
    require_headers,
)
from settlekit.storage import files
from settlekit.storage.scratch import Materializer, materialize


class Books:
    """DataFrame views of the sources in `source_dir`, each loaded and validated on first use.

    The primary processor's lines are read from the CSV files under `settlement_dir`, if set.
    Otherwise they are read from the `settlement_rows` table, falling back to the subdirectory
    of daily CSV files. CSV lines are split into fields once and materialized in scratch storage.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, settlement_dir: str | None = None
    ):
        self.spark = spark
        self.source_dir = str(source_dir).rstrip("/")
        self.settlement_dir = settlement_dir
        self._opened: dict[str, DataFrame] = {}

    def path(self, source: str) -> str:
        return f"{self.source_dir}/{source}.parquet"

    def raw(self, source: str) -> DataFrame:
        """Return a source's raw rows. Raises SourceError if the source or a column is missing."""
        if source not in self._opened:
            self._opened[source] = self._open(source)
        return self._opened[source]

    def open(self, *sources: str) -> None:
        """Load and validate the given sources concurrently."""
        run_concurrently(self.spark, *[partial(self.raw, source) for source in sources])

    def problems(self, *sources: str) -> dict[str, str]:
        """Return the error message for each source that fails to load."""

        def get_load_error(source: str) -> str | None:
            try:
                self.raw(source)
            except SourceError as error:
                return str(error)
            return None

        errors = run_concurrently(
            self.spark, *[partial(get_load_error, source) for source in sources]
        )
        return {
            source: error
            for source, error in zip(sources, errors, strict=True)
            if error
        }

    def _open(self, source: str) -> DataFrame:
        if source == "settlement_rows" and (csv_dir := self._csv_folder()):
            return read_settlement_files(self.spark, csv_dir)
        return read_extract(self.spark, self.path(source), get_source_schema(source))

    def _csv_folder(self) -> str | None:
        if self.settlement_dir:
            return str(self.settlement_dir)
        if files.exists(self.spark, self.path("settlement_rows")):
            return None
        return find_settlement_folder(self.spark, self.source_dir)

    def _typed(self, source: str) -> DataFrame:
        return get_source_schema(source).conform(self.raw(source))

    # Internal records

    @cached_property
    def batches(self) -> list[int]:
        """Batch numbers of the two required transaction extracts and any additional ones."""
        names = files.names_matching(self.spark, self.path(f"{EXTRACT_PREFIX}*"))
        batch_ids = [
            name.removeprefix(EXTRACT_PREFIX).removesuffix(".parquet") for name in names
        ]
        return sorted(
            {*TRANSACTION_EXTRACTS, *map(int, filter(str.isdecimal, batch_ids))}
        )

    @cached_property
    def extracts(self) -> list[str]:
        """Source names of the transaction extracts."""
        return [f"{EXTRACT_PREFIX}{batch}" for batch in self.batches]

    def with_further_extracts(self, sources: Iterable[str]) -> list[str]:
        return list(dict.fromkeys([*self.extracts, *sources]))

    def changes_of(self, batches: Iterable[int]) -> DataFrame:
        """Combine the given extracts into a typed change log with the union of their columns."""
        return transaction_log(
            {batch: self.raw(f"{EXTRACT_PREFIX}{batch}") for batch in batches}
        )

    @cached_property
    def transaction_log(self) -> DataFrame:
        return TRANSACTIONS.with_optional(self.changes_of(self.batches))

    @cached_property
    def transactions(self) -> DataFrame:
        """The current state of every transaction."""
        return get_current_state(self.transaction_log, "transaction_id")

    def transactions_created(
        self, first: date, last: date, materializer: Materializer = materialize
    ) -> DataFrame:
        """Return the current state of the transactions created in a date range.

        A later change can move a transaction out of the range, so the date filter only selects
        candidate ids. Changes older than the earliest in-range change cannot affect their state
        and are skipped. The id filter is skipped when most remaining changes are in range,
        because it would cost more than it saves.
        """
        in_range = may_fall_between("created_at", first, last)
        changes = self.with_changes(in_range).transaction_log
        candidates = materializer(changes.select("transaction_id", "changed_at"))
        min_date, candidate_count = candidates.agg(
            F.min(utc_date("changed_at")), count("*")
        ).first()
        recent = self.with_changes(may_fall_between("_timestamp", min_date))
        if 2 * candidate_count <= recent.transaction_log.count():
            recent = recent.of_ids(
                materializer(candidates.select("transaction_id").distinct())
            )
        keyed_df = recent.transactions.filter(col("transaction_id").isNotNull())
        return keyed_df.filter(col("created_date").between(first, last))

    @cached_property
    def completed_transactions(self) -> DataFrame:
        return self.transactions.filter(has_status(COMPLETED))

    @cached_property
    def merchant_log(self) -> DataFrame:
        return self._typed("enterprise_company")

    @cached_property
    def merchants(self) -> DataFrame:
        return get_current_state(self.merchant_log, "merchant_id")

    # Output of the upstream reconciliation service

    @cached_property
    def run_log(self) -> DataFrame:
        return self._typed("reconciliation_runs")

    @cached_property
    def runs(self) -> DataFrame:
        return get_current_state(self.run_log, "id").withColumnRenamed("id", "run_id")

    @cached_property
    def effective_runs(self) -> DataFrame:
        return effective_runs(self.runs)

    @cached_property
    def result_log(self) -> DataFrame:
        return self._typed("reconciliation_results")

    @cached_property
    def results(self) -> DataFrame:
        """The current results of all runs, including failed, superseded and unknown runs."""
        return get_current_state(self.result_log, "id").withColumnRenamed(
            "id", "result_id"
        )

    @cached_property
    def effective_results(self) -> DataFrame:
        """The current results of effective runs, with dates taken from the run."""
        return with_run_details(self.results, self.effective_runs, "inner")

    # Settlement files from the primary processor

    @cached_property
    def raw_lines(self) -> DataFrame:
        return self.raw("settlement_rows")

    @cached_property
    def lines(self) -> DataFrame:
        """All settlement lines, cleaned and annotated with validation errors."""
        return clean_lines(self.raw_lines)

    def parse_lines_once(self, materializer: Materializer) -> None:
        """Materialize the cleaned lines for jobs that read both valid and invalid lines."""
        self.lines = materializer(clear_raw_for_valid_lines(self.lines))

    @cached_property
    def faulty_lines(self) -> DataFrame:
        return faulty_lines(self.lines)

    @cached_property
    def valid_lines(self) -> DataFrame:
        """Lines that pass validation. Cheaper than `settlements` when duplicates are acceptable.

        Raises SourceError if a CSV file lacks a column, since all its settlements would be lost.
        """
        require_headers(self.raw_lines)
        return valid_lines(self.lines)

    @cached_property
    def settlements(self) -> DataFrame:
        return deduplicate_within_date(
            repartition_unless_skewed(self.valid_lines, self.hot_settled_ids)
        )

    @cached_property
    def volume_lines(self) -> DataFrame:
        return volume_lines(
            repartition_unless_skewed(self.valid_lines, self.hot_settled_ids),
            self.hot_settled_ids,
        )

    # Filtered views

    def filed(self, first: date | None = None, last: date | None = None) -> "Books":
        """Return a view with the settlement files filtered to an inclusive date range."""
        if "settlement_rows" not in self._opened and (csv_dir := self._csv_folder()):
            lines = read_settlement_files(self.spark, csv_dir, first, last)
        else:
            lines = self.raw_lines
        filtered_lines = lines.filter(is_file_date_between("file_name", first, last))
        return _CompositeBooks(self, {"settlement_rows": lambda: filtered_lines})

    def filed_on(self, dates: set[date | None]) -> "Books":
        """Return a view with only the settlement files for `dates`; None selects undated files."""
        pruned = (
            self if None in dates or not dates else self.filed(min(dates), max(dates))
        )
        date_filter = is_in_dates(file_reference_date("file_name"), dates)
        return pruned.restricted(
            {"settlement_rows": lambda lines: lines.filter(date_filter)}
        )

    def restricted(
        self, filters: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> "Books":
        """Return a view with each filter applied to the raw rows of its source."""

        def filter_source(source: str) -> DataFrame:
            return filters[source](self.raw(source))

        return _CompositeBooks(
            self, {source: partial(filter_source, source) for source in filters}
        )

    def with_changes(self, condition: Column) -> "Books":
        """Return a view with the raw transaction extracts filtered by `condition`."""
        return self.restricted(
            dict.fromkeys(self.extracts, lambda df: df.filter(condition))
        )

    def concerning(self, candidates: DataFrame) -> "Books":
        """Return a view with changes and settlement lines filtered to the ids in `candidates`.

        Reports on rare conditions first find candidate ids with a cheap filter. Only the rows
        for those ids are then parsed and sorted, which gives the same result with less work.
        """
        return self.of_ids(materialize(candidates.select("transaction_id").distinct()))

    def of_ids(self, ids: DataFrame) -> "Books":
        """Like `concerning`, but for ids that are already deduplicated and materialized."""
        candidate_ids = ids.select(col("transaction_id").alias("suspect"))

        def filter_source(source: str, join_key: Column) -> DataFrame:
            keyed_df = self.raw(source).withColumn("suspect", join_key)
            return lookup(keyed_df, candidate_ids, "suspect", "semi").drop("suspect")

        join_keys = dict.fromkeys(self.extracts, col("transaction_id"))
        join_keys["settlement_rows"] = normalize_id("transaction_id")
        return _IdFilteredBooks(
            self,
            {
                name: partial(filter_source, name, key)
                for name, key in join_keys.items()
            },
        )

    def concerning_reversals(self) -> "Books":
        return self.concerning(self.line_keys.filter(has_status(REVERSED)))

    # Date range of the settlement files

    @cached_property
    def earliest_date(self) -> date | None:
        """The earliest reference date with a settlement."""
        return self._outermost_date(F.min)

    @cached_property
    def latest_date(self) -> date | None:
        """The latest reference date with a settlement."""
        return self._outermost_date(F.max)

    def _outermost_date(self, agg_func: Callable[[str], Column]) -> date | None:
        """Get the min or max date from file names; parse all lines only if it has no valid line."""
        file_date = (
            count_lines_per_file(self.raw_lines)
            .agg(agg_func("reference_date"))
            .first()[0]
        )
        if (
            file_date is None
            or not valid_lines(self.filed(file_date, file_date).lines).isEmpty()
        ):
            return file_date
        return self.valid_lines.agg(agg_func("reference_date")).first()[0]

    # Transactions joined with settlements

    def ledger(self, rule: MatchRule = DEFAULT_MATCH_RULE) -> DataFrame:
        return matching.ledger(
            self.transactions, self.settlements, rule, self.hot_settled_ids
        )

    @cached_property
    def linked_settlements(self) -> DataFrame:
        """Settlements inner-joined to current transactions by id, with no date window."""
        return matching.join_settlements(
            self.transactions, self.settlements, "inner", hot_ids=self.hot_settled_ids
        )

    # Hot keys, detected on the sources so that it takes only one scan of the key columns

    @cached_property
    def line_keys(self) -> DataFrame:
        """Raw settlement lines with only the key columns normalized."""
        return self.raw_lines.withColumns(
            {
                "transaction_id": normalize_id("transaction_id"),
                "merchant_id": upper_code("merchant_id"),
                "currency": upper_code("currency"),
                "processor_reference": trim_to_null("processor_reference"),
                "status": upper_code("status"),
            }
        )

    @cached_property
    def hot_settled_ids(self) -> HotKeys:
        return find_hot_keys(self.line_keys, "transaction_id")

    @cached_property
    def hot_changed_ids(self) -> HotKeys:
        return find_hot_keys(self.transaction_log, "transaction_id")

    @cached_property
    def changes_by_id(self) -> DataFrame:
        """The transaction log, repartitioned by id unless skewed, for reuse across per-id steps."""
        return repartition_unless_skewed(self.transaction_log, self.hot_changed_ids)


class _CompositeBooks(Books):
    """A view that overrides the sources in `parts` and delegates all others to `whole`."""

    def __init__(self, whole: Books, parts: Mapping[str, Callable[[], DataFrame]]):
        super().__init__(whole.spark, whole.source_dir)
        self._whole = whole
        self._parts = parts

    def raw(self, source: str) -> DataFrame:
        return (
            self._parts[source]() if source in self._parts else self._whole.raw(source)
        )

    def _csv_folder(self) -> None:
        return None

    @cached_property
    def batches(self) -> list[int]:
        return self._whole.batches


class _IdFilteredBooks(_CompositeBooks):
    """A view filtered by a semi join. Hot keys are detected before the join so it runs once."""

    @cached_property
    def hot_settled_ids(self) -> HotKeys:
        return self._whole.hot_settled_ids
