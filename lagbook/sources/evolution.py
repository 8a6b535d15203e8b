"""Schema evolution rules for changing a stored table without rewriting its existing files.

Type widening is allowed only if it is lossless and Spark's Parquet reader can apply it on read.
"""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructType,
    TimestampNTZType,
)

# Maps each type to the types it can be widened to without loss.
_TYPE_WIDENINGS = {
    ByteType(): (ShortType(), IntegerType(), LongType(), DoubleType()),
    ShortType(): (IntegerType(), LongType(), DoubleType()),
    IntegerType(): (LongType(), DoubleType()),
    FloatType(): (DoubleType(),),
    DateType(): (TimestampNTZType(),),
}
# Decimal types wide enough for each integer's Parquet physical type (INT32 or INT64).
_DECIMAL_EQUIVALENTS = {
    ByteType(): DecimalType(10, 0),
    ShortType(): DecimalType(10, 0),
    IntegerType(): DecimalType(10, 0),
    LongType(): DecimalType(20, 0),
}


class NarrowingError(ValueError):
    """Raised when the stored types of ``columns`` cannot be widened to their incoming types."""

    def __init__(self, changes: dict[str, tuple[DataType, DataType]]):
        self.columns = list(changes)
        reasons = (
            f"column {name} is stored as {stored.simpleString()}, "
            f"which does not widen to {incoming.simpleString()}"
            for name, (stored, incoming) in changes.items()
        )
        super().__init__("; ".join(reasons))


def holds(target: DataType, source: DataType) -> bool:
    """Return whether files written with type ``source`` can be read as ``target`` without loss."""
    match target, _DECIMAL_EQUIVALENTS.get(source, source):
        case DecimalType(), DecimalType() as decimal:
            return (
                target.precision - decimal.precision
                >= target.scale - decimal.scale
                >= 0
            )
        case ArrayType(), ArrayType():
            return holds(target.elementType, source.elementType)
        case MapType(), MapType():
            return holds(target.keyType, source.keyType) and holds(
                target.valueType, source.valueType
            )
        case StructType(), StructType():
            dtypes = {field.name.lower(): field.dataType for field in target}
            return all(
                holds(dtypes.get(f.name.lower(), NullType()), f.dataType)
                for f in source
            )
    return target == source or target in _TYPE_WIDENINGS.get(source, ())


def evolve_schema(stored: StructType, incoming: StructType) -> StructType:
    """Merge the incoming schema into the stored one, widening types and appending new columns.

    Names match case-insensitively. A stored column is unchanged if the incoming schema omits it
    or gives it ``NullType``.
    """
    incoming_fields = {f.name.lower(): f for f in incoming if f.dataType != NullType()}
    schema, incompatible = StructType(), {}
    for field in stored:
        dtype = incoming_fields.pop(field.name.lower(), field).dataType
        if not holds(dtype, field.dataType):
            incompatible[field.name] = field.dataType, dtype
        schema.add(field.name, dtype)
    if incompatible:
        raise NarrowingError(incompatible)
    return StructType([*schema, *incoming_fields.values()]).toNullable()
