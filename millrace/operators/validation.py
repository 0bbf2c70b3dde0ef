"""Declarative schema validation for nested JSON records in batch or streaming DataFrames.

A spec compiles to column expressions, so validation needs no shuffle and no Python worker::

    PRODUCT = Record({"id": integer(), "price": number(greater_than(0)), "tags": ListOf(string())})
    validated = validate(df, parse_json(spark, df.body), PRODUCT)

Every error in a record is reported with its field path ('profile.score', 'tags.0'), a code and a message. Each path
has at most one error, and no nested errors are reported for a field that is missing or has the wrong type.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from millrace.functions import json_values
from millrace.operators.reshape import with_columns_no_pushdown

Transform = Callable[[Column], Column]
FieldPath = tuple[str | Column, ...]


@dataclass(frozen=True)
class Check:
    """A constraint on a correctly typed value. The check fails if the predicate is false or null."""

    code: str
    message: str
    passes: Callable[[Column], Column]


@dataclass(frozen=True)
class FieldSpec(ABC):
    """The spec for one JSON value: its expected type, validation checks and output transforms."""

    checks: tuple[Check, ...] = field(default=(), kw_only=True)
    rewrites: tuple[Transform, ...] = field(default=(), kw_only=True)

    @abstractmethod
    def shape(self) -> DataType:
        """Return the Spark type of the nested structure, with a variant at each leaf."""

    @abstractmethod
    def convert(self, structured: Column) -> Column:
        """Convert to the declared type, with null for anything that is missing or cannot be converted."""

    @abstractmethod
    def errors(self, typed: Column, raw: Column, path: FieldPath) -> Column:
        """Return an array of validation errors for this value and its nested values."""

    def deliver(self, typed: Column) -> Column:
        """Apply all output transforms to the typed value."""
        for transform in self.rewrites:
            typed = F.when(typed.isNotNull(), transform(typed))
        return typed

    def is_rewritten(self) -> bool:
        """Return whether this spec or any nested spec has output transforms."""
        return bool(self.rewrites)

    def _own_error(
        self, typed: Column, path: FieldPath, code: str, message: str
    ) -> Column:
        """Return an array with the type error or else the first failed check; empty if the value is valid."""
        error_expr = F.when(typed.isNull(), _error(path, code, message))
        for check in self.checks:
            error_expr = error_expr.when(
                ~check.passes(typed).eqNullSafe(True),
                _error(path, check.code, check.message),
            )
        return error_expr.otherwise(F.array())


@dataclass(frozen=True)
class Scalar(FieldSpec):
    """A JSON scalar. Create one with ``string``, ``integer``, ``number``, ``boolean``, ``timestamp`` or ``one_of``."""

    expected: str
    converter: Callable[[Column], Column]
    type_code: str = "type"

    def shape(self) -> DataType:
        return VariantType()

    def convert(self, structured: Column) -> Column:
        return self.converter(structured)

    def errors(self, typed: Column, raw: Column, path: FieldPath) -> Column:
        return self._own_error(typed, path, self.type_code, f"must be {self.expected}")


@dataclass(frozen=True)
class ListOf(FieldSpec):
    """A JSON array of any length whose elements all match the same spec."""

    element: FieldSpec

    def shape(self) -> DataType:
        return ArrayType(self.element.shape())

    def convert(self, structured: Column) -> Column:
        return F.transform(structured, lambda item: self.element.convert(item))

    def errors(self, typed: Column, raw: Column, path: FieldPath) -> Column:
        def element_errors(item: Column, index: Column) -> Column:
            raw_item = F.get(json_values.as_list(raw), index)
            return self.element.errors(item, raw_item, (*path, index.cast("string")))

        array_error = self._own_error(typed, path, "type", "must be a list")
        return F.when(typed.isNull(), array_error).otherwise(
            F.concat(array_error, F.flatten(F.transform(typed, element_errors)))
        )

    def deliver(self, typed: Column) -> Column:
        if self.element.is_rewritten():
            typed = F.transform(typed, lambda item: self.element.deliver(item))
        return super().deliver(typed)

    def is_rewritten(self) -> bool:
        return super().is_rewritten() or self.element.is_rewritten()


@dataclass(frozen=True)
class Record(FieldSpec):
    """A JSON object with required fields. Fields that are not declared are ignored."""

    fields: Mapping[str, FieldSpec]
    name: str = "record"

    def with_check(self, path: str, check: Check) -> "Record":
        """Return a copy with ``check`` added to the field at the dotted ``path``."""
        return self._amend(
            path, lambda spec: replace(spec, checks=(*spec.checks, check))
        )

    def with_rewrite(self, path: str, transform: Transform) -> "Record":
        """Return a copy that applies ``transform`` to the output of the field at the dotted ``path``."""
        return self._amend(
            path, lambda spec: replace(spec, rewrites=(*spec.rewrites, transform))
        )

    def _amend(self, path: str, update: Callable[[FieldSpec], FieldSpec]) -> "Record":
        head, _, rest = path.partition(".")
        spec = self.fields.get(head)
        if spec is None or (rest and not isinstance(spec, Record)):
            raise KeyError(f"no declared field at {path!r}")
        return replace(
            self,
            fields={
                **self.fields,
                head: spec._amend(rest, update) if rest else update(spec),
            },
        )

    def shape(self) -> DataType:
        return StructType(
            [StructField(name, spec.shape()) for name, spec in self.fields.items()]
        )

    def convert(self, structured: Column) -> Column:
        typed_fields = (
            spec.convert(structured[name]).alias(name)
            for name, spec in self.fields.items()
        )
        return F.when(structured.isNotNull(), F.struct(*typed_fields))

    def errors(self, typed: Column, raw: Column, path: FieldPath) -> Column:
        def field_errors(name: str, spec: FieldSpec) -> Column:
            value = typed[name]
            raw_value = json_values.get_json_field(raw, name)
            field_path = (*path, name)
            is_missing = value.isNull() & raw_value.isNull()
            missing_error = F.when(
                is_missing, _error(field_path, "missing", "is required")
            )
            return missing_error.otherwise(spec.errors(value, raw_value, field_path))

        record_error = self._own_error(
            typed, path or (self.name,), "type", "must be an object"
        )
        nested_errors = [field_errors(name, spec) for name, spec in self.fields.items()]
        return F.when(typed.isNull(), record_error).otherwise(
            F.concat(record_error, *nested_errors)
        )

    def deliver(self, typed: Column) -> Column:
        transformed = typed
        for name, spec in self.fields.items():
            if spec.is_rewritten():
                transformed = transformed.withField(
                    f"`{name}`", spec.deliver(typed[name])
                )
        return super().deliver(transformed)

    def is_rewritten(self) -> bool:
        return super().is_rewritten() or any(
            spec.is_rewritten() for spec in self.fields.values()
        )


def validate(
    df: DataFrame,
    json: Column,
    spec: Record,
    value: str = "value",
    errors: str = "errors",
) -> DataFrame:
    """Validate the variant column ``json`` against ``spec``, adding a typed ``value`` column and an ``errors`` array.

    No rows are dropped: valid rows have an empty array, and invalid rows keep the fields that converted successfully.
    """
    raw, typed = F.col("_raw"), F.col("_typed")
    converted = (
        df.withColumn("_raw", json)
        .withColumn("_shaped", raw.try_cast(spec.shape()))
        .withColumn("_typed", spec.convert(F.col("_shaped")))
    )
    output_columns = {value: spec.deliver(typed), errors: spec.errors(typed, raw, ())}
    return with_columns_no_pushdown(converted, **output_columns).drop(
        "_raw", "_shaped", "_typed"
    )


def string(*checks: Check) -> Scalar:
    """Return a spec for a JSON string."""
    return Scalar("a string", json_values.as_string, checks=checks)


def integer(*checks: Check) -> Scalar:
    """Return a spec for a 64-bit integer. Values such as 3.0 and "3" are coerced."""
    return Scalar("an integer", json_values.as_integer, checks=checks)


def number(*checks: Check) -> Scalar:
    """Return a spec for a finite number. Numeric strings are coerced."""
    return Scalar("a number", json_values.as_number, checks=checks)


def boolean(*checks: Check) -> Scalar:
    """Return a spec for a boolean. The values 1 and 0 and strings such as "yes" or "off" are coerced."""
    return Scalar("a boolean", json_values.as_boolean, checks=checks)


def timestamp(*checks: Check) -> Scalar:
    """Return a spec for a valid date string with an optional time."""
    return Scalar("date text", json_values.as_timestamp, checks=checks)


def one_of(*choices: str) -> Scalar:
    """Return a spec for a string in ``choices``. Any other value, including null, is an 'enum' error."""
    expected = f"one of {', '.join(choices)}"
    enum_check = Check(
        "enum", f"must be {expected}", lambda value: value.isin(*choices)
    )
    return Scalar(
        expected, json_values.as_string, type_code="enum", checks=(enum_check,)
    )


def greater_than(bound: float) -> Check:
    """Require a value strictly greater than ``bound``."""
    return Check("range", f"must be above {bound}", lambda value: value > bound)


def between(low: float, high: float) -> Check:
    """Require a value between ``low`` and ``high``, inclusive."""
    return Check(
        "range", f"must be from {low} to {high}", lambda value: value.between(low, high)
    )


def email_address() -> Check:
    """Require at least one character before the first '@' and a dot somewhere after it."""
    return Check(
        "email",
        "must be an email address",
        lambda value: value.rlike(r"\A[^@]++@[^.]*+\."),
    )


def error_list(path: str, code: str, message: str | Column) -> Column:
    """Build a single-error array for a failure detected outside schema validation."""
    return _error((path,), code, message)


def format_errors(errors: Column) -> Column:
    """Format an error array as a single string, such as 'name:type,price:range'."""
    return F.array_join(
        F.transform(
            errors, lambda error: F.concat_ws(":", error["location"], error["code"])
        ),
        ",",
    )


def _error(path: FieldPath, code: str, message: str | Column) -> Column:
    location = F.concat_ws(".", *map(F.lit, path))
    return F.array(
        F.struct(
            location.alias("location"),
            F.lit(code).alias("code"),
            F.lit(message).alias("message"),
        )
    )
