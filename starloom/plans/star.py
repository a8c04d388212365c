"""The star schema of one source folder, built lazily by each job from the tables as they are."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom import params
from starloom.operators import dimensions as dim
from starloom.operators.facts import Dims, resolve_keys, revenue_lines, with_members, with_products
from starloom.operators.history import product_history
from starloom.session import materialize
from starloom.sources.reader import Sources


class Star:
    """Dimensions, revenue lines and the core fact of the first load.

    Dimensions are keyed once (keys are materialised by `assign_keys`), so every
    table derived from this object refers to the same keys.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, sources: Sources | None = None):
        self.spark = spark
        self.src = sources if sources is not None else Sources(spark, root)

    @cached_property
    def calendar(self) -> DataFrame:
        return dim.calendar(self.spark, params.CALENDAR_START, params.CALENDAR_DAYS)

    @cached_property
    def store(self) -> DataFrame:
        return dim.store_dimension(self.src)

    @cached_property
    def customer(self) -> DataFrame:
        return dim.customer_dimension(self.src)

    @cached_property
    def product(self) -> DataFrame:
        return dim.product_dimension(self.src)

    @cached_property
    def category(self) -> DataFrame:
        return dim.category_dimension(self.product)

    @cached_property
    def history(self) -> DataFrame:
        """Type 2 history of sale products, stored once per star."""
        return materialize(product_history(self.src), "product-history")

    @cached_property
    def dims(self) -> Dims:
        return Dims(self.calendar, self.store, self.customer, self.product)

    @cached_property
    def lines(self) -> DataFrame:
        return revenue_lines(self.src)

    def fact(self, carry: tuple[str, ...] = ()) -> DataFrame:
        lines = revenue_lines(self.src, receipts=with_members(self.dims, carry), products=with_products(self.dims, carry))
        return resolve_keys(lines, self.dims, carry)

    def member_lines(self, carry: tuple[str, ...] = ()) -> DataFrame:
        """Revenue lines of known stores, customers and days, with their keys."""
        return revenue_lines(self.src, receipts=with_members(self.dims, carry))
