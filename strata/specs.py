"""Declared tables: raw delivery schema, stored schema, key, limits and references.

One ``EntitySpec`` per table drives every layer: which raw columns are read,
how each is typed for storage, which values cannot be stored (and so reject
their delivery file), and which parent each reference points to.  The
operators stay schema-agnostic and take these specs as parameters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import parsing, text

FILE_COLUMN = "nome_arquivo"
LANDED_COLUMN = "recebido_em"


@dataclass(frozen=True)
class Field:
    """One stored column.

    ``raw`` is the delivered type; ``stored`` the storage type.  ``limit`` is
    the ``VARCHAR`` length for text, ``int32`` marks integers narrowed to 32
    bits, ``money`` the amount rounded to ``decimal(10,2)``; ``parse`` turns
    delivered text into the stored value.
    """

    name: str
    raw: str
    stored: str
    limit: int | None = None
    int32: bool = False
    money: bool = False
    parse: Callable[[Column], Column] | None = None

    def conformed(self) -> Column:
        c = F.col(self.name)
        if self.limit is not None:
            c = text.fit_text(c, self.limit)
        elif self.int32:
            c = parsing.to_int32(c)
        elif self.money:
            c = parsing.to_money(c)
        elif self.parse is not None:
            c = self.parse(c)
        return c.cast(self.stored).alias(self.name)

    def out_of_bounds(self) -> Column | None:
        if self.limit is not None:
            return text.text_too_long(self.name, self.limit)
        if self.int32:
            return parsing.int32_out_of_range(self.name)
        if self.money:
            return parsing.money_out_of_range(self.name)
        return None


@dataclass(frozen=True)
class Reference:
    """A column that must equal the key of a row of ``parent``."""

    column: str
    parent: str
    parent_key: str = "id"


@dataclass(frozen=True)
class EntitySpec:
    name: str
    key: str
    fields: tuple[Field, ...]
    references: tuple[Reference, ...] = ()
    landed: bool = False
    delivery_format: str = "parquet"
    extra_raw: tuple[str, ...] = field(default=())

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def raw_schema(self) -> T.StructType:
        """Schema of the raw delivery rows, lineage columns included."""
        cols = [T.StructField(f.name, _parse_type(f.raw)) for f in self.fields]
        cols.append(T.StructField(FILE_COLUMN, T.StringType()))
        if self.landed:
            cols.append(T.StructField(LANDED_COLUMN, T.TimestampNTZType()))
        return T.StructType(cols)

    def stored_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _parse_type(f.stored)) for f in self.fields])

    def conform(self, raw: DataFrame, keep_file: bool = True) -> DataFrame:
        """Type raw rows for storage, in stored column order."""
        cols = [f.conformed() for f in self.fields]
        if keep_file:
            cols.append(F.col(FILE_COLUMN))
        return raw.select(*cols)

    def out_of_bounds(self) -> Column:
        """True when any value of the row cannot be stored."""
        checks = [c for c in (f.out_of_bounds() for f in self.fields) if c is not None]
        out = F.lit(False)
        for c in checks:
            out = out | c
        return out

    def bounded_fields(self) -> list[Field]:
        return [f for f in self.fields if f.out_of_bounds() is not None]


def _parse_type(ddl: str) -> T.DataType:
    return T._parse_datatype_string(ddl)


MEMBERS = EntitySpec(
    name="associado",
    key="id",
    fields=(
        Field("id", "bigint", "int", int32=True),
        Field("nome", "string", "string", limit=100),
        Field("sobrenome", "string", "string", limit=100),
        Field("idade", "int", "int", int32=True),
        Field("email", "string", "string", limit=255),
    ),
    delivery_format="csv",
)

ACCOUNTS = EntitySpec(
    name="conta",
    key="id",
    fields=(
        Field("id", "bigint", "int", int32=True),
        Field("tipo", "string", "string", limit=100),
        Field("data_criacao", "string", "timestamp_ntz", parse=parsing.parse_ymd_datetime),
        Field("id_associado", "bigint", "int", int32=True),
    ),
    references=(Reference("id_associado", "associado"),),
    delivery_format="xml",
)

CARDS = EntitySpec(
    name="cartao",
    key="id",
    fields=(
        Field("id", "bigint", "int", int32=True),
        Field("num_cartao", "bigint", "bigint"),
        Field("nom_impresso", "string", "string", limit=100),
        Field("data_criacao", "string", "timestamp_ntz", parse=parsing.parse_iso_datetime),
        Field("id_conta", "bigint", "int", int32=True),
        Field("id_associado", "bigint", "int", int32=True),
    ),
    references=(Reference("id_associado", "associado"), Reference("id_conta", "conta")),
    delivery_format="json",
)

TRANSACTIONS = EntitySpec(
    name="movimento",
    key="id",
    fields=(
        Field("id", "bigint", "int", int32=True),
        Field("vlr_transacao", "double", "decimal(10,2)", money=True),
        Field("des_transacao", "string", "string", limit=100),
        Field("data_movimento", "string", "timestamp_ntz", parse=parsing.parse_dmy_midnight),
        Field("id_cartao", "bigint", "int", int32=True),
    ),
    references=(Reference("id_cartao", "cartao"),),
    landed=True,
)

# Load order of the bronze stage: parents before children.
ENTITIES: tuple[EntitySpec, ...] = (MEMBERS, ACCOUNTS, CARDS, TRANSACTIONS)
BY_NAME = {e.name: e for e in ENTITIES}

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("data_carga", T.TimestampNTZType()),
        T.StructField("nome_arquivo", T.StringType()),
        T.StructField("tabela_carga", T.StringType()),
    ]
)

# Columns of the flat report, in order, with their types.
GOLD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("nome_associado", "string"),
    ("sobrenome_associado", "string"),
    ("idade_associado", "bigint"),
    ("vlr_transacao_movimento", "decimal(10,2)"),
    ("des_transacao_movimento", "string"),
    ("data_movimento", "timestamp_ntz"),
    ("numero_cartao", "bigint"),
    ("nome_impresso_cartao", "string"),
    ("data_criacao_cartao", "timestamp_ntz"),
    ("tipo_conta", "string"),
    ("data_criacao_conta", "timestamp_ntz"),
)


def gold_schema() -> T.StructType:
    return T.StructType([T.StructField(n, _parse_type(t)) for n, t in GOLD_COLUMNS])
