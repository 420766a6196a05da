"""Run context shared by all jobs: inputs, warehouse, run date and language services."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import cached_property, partial

from pyspark.sql import SparkSession

from marquee.language.lexicon import Lexicon
from marquee.language.services import (
    FALLBACK_BUDGET,
    CharacterBudget,
    TextService,
    detector_with_fallback,
    translator_with_fallback,
)
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import LEXICON
from marquee.sources.scratch import new_scratch_path
from marquee.sources.warehouse import Warehouse

# A fixed default run date (a Sunday) keeps queries reproducible.
DEFAULT_RUN_DATE = date(2026, 3, 15)
SCHEDULED_TIME = time(11, tzinfo=UTC)
FIRST_YEAR = 2000


@dataclass(frozen=True)
class FallbackServices:
    """Paid fallbacks for texts the primary services fail on. Each has a separate ``budget``."""

    detector: TextService | None = None
    translator: TextService | None = None
    budget: int = FALLBACK_BUDGET


class Run:
    """Execution context for a single run of one or more jobs.

    ``run_date`` defaults to the date of ``started_at``, which defaults to the current time.
    ``detector`` and ``translator`` default to services backed by the input lexicon.
    """

    def __init__(
        self,
        inputs: InputTables,
        warehouse: Warehouse,
        run_date: date | None = None,
        *,
        started_at: datetime | None = None,
        environment: str = "prod",
        database: str = "catalog",
        detector: TextService | None = None,
        translator: TextService | None = None,
        fallbacks: FallbackServices = FallbackServices(),
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = warehouse
        self.started_at = started_at or datetime.now(UTC)
        self.date = run_date or self.started_at.date()
        self.environment = environment
        self.database = database
        self.fallbacks = fallbacks
        self._detector = detector
        self._translator = translator

    @classmethod
    def isolated(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_date: date = DEFAULT_RUN_DATE,
        inherit: bool = True,
        **options,
    ) -> "Run":
        """Create a run with its own new warehouse in the shared scratch directory.

        The warehouse starts with the tables in ``data_dir``, or empty if ``inherit`` is false.
        """
        inputs = InputTables(spark, data_dir)
        warehouse = Warehouse(
            spark, new_scratch_path(spark, "warehouse"), inputs if inherit else None
        )
        started_at = datetime.combine(run_date, SCHEDULED_TIME)
        return cls(inputs, warehouse, started_at=started_at, **options)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.inputs.read(LEXICON))

    @cached_property
    def detector(self) -> TextService:
        return self._detector or self.lexicon.detector()

    @cached_property
    def translator(self) -> TextService:
        return self._translator or self.lexicon.translator()

    def use_lexicon_fallback(
        self, budget: int = FALLBACK_BUDGET, paid_first: bool = False
    ) -> None:
        """Use the lexicon's secondary translator as the paid service.

        With ``paid_first``, it becomes the primary translator and no budget applies.
        """
        paid_translator = self.lexicon.translator("fallback_pt")
        if paid_first:
            self.translator = translator_with_fallback(paid_translator, self.translator)
        else:
            self.fallbacks = FallbackServices(
                self.fallbacks.detector, paid_translator, budget
            )

    def services(
        self, budget_keys: Sequence[str], order_by: str
    ) -> tuple[TextService, TextService]:
        """Return the detector and translator for one pass.

        Each fallback service gets a fresh character budget per ``budget_keys`` group.
        """
        fallbacks = self.fallbacks
        translator = self.translator
        create_budget = partial(
            CharacterBudget, fallbacks.budget, budget_keys, order_by
        )
        if fallbacks.translator:
            translator = translator_with_fallback(
                translator, fallbacks.translator, create_budget()
            )
        return (
            detector_with_fallback(self.detector, fallbacks.detector, create_budget()),
            translator,
        )
