"""Declared table specifications.

Parquet cannot hold NOT NULL, PRIMARY KEY, UNIQUE or FOREIGN KEY constraints, so a
``TableSpec`` is the source of truth for them; checks in ``operators.quality`` enforce
them as Spark jobs.  A spec also gives the declared schema a table is read under.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str  # Spark SQL type name, e.g. "bigint", "string", "double"
    not_null: bool = False
    default: str | None = None

    def signature(self) -> tuple[str, str, bool, str | None]:
        """(lower-cased name, upper-cased type, declared not-null, default text)."""
        return (self.name.lower(), self.type.upper(), bool(self.not_null), self.default)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Columns that must not be NULL for validation purposes, beyond declared not-null
    # (a bare INTEGER PRIMARY KEY is not declared not-null but still may not be NULL).
    required: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    def struct_type(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl())

    def required_columns(self) -> list[str]:
        cols = [c.name for c in self.columns if c.not_null]
        cols += [c for c in self.required if c not in cols]
        return cols

    @classmethod
    def from_dict(cls, stored: dict) -> TableSpec:
        """A spec from what ``dataclasses.asdict`` gave, also after a trip through JSON."""
        return cls(stored["name"], tuple(ColumnSpec(**c) for c in stored["columns"]), tuple(stored["primary_key"]),
                   tuple(stored["unique"]), tuple(ForeignKey(**k) for k in stored["foreign_keys"]), tuple(stored["required"]))


def table(name: str, ddl: str, *, not_null=(), primary_key=(), unique=(), foreign_keys=(),
          required=(), all_required: bool = False) -> TableSpec:
    """Build a TableSpec from a compact "col type, col type" string."""
    cols = []
    for part in ddl.split(","):
        col_name, col_type = part.split()
        nn = all_required or col_name in not_null
        cols.append(ColumnSpec(col_name, col_type, nn))
    fks = tuple(ForeignKey(*fk) for fk in foreign_keys)
    return TableSpec(name, tuple(cols), tuple(primary_key), tuple(unique), fks, tuple(required))


# --- Source tables of the migration workload, with their declared constraints. ---

SALES_RECORDS = table(
    "sales_records",
    "id bigint, rep_name string, rep_email string, rep_region string, customer_name string, "
    "customer_email string, customer_tier string, product_name string, product_sku string, "
    "product_category string, quantity bigint, unit_price double, discount_pct bigint, sale_date string",
    all_required=True, primary_key=("id",))
LEGACY_CUSTOMERS = table(
    "legacy_customers",
    "id bigint, full_name string, contact_email string, phone string, account_type string, join_date string",
    not_null=("id",), primary_key=("id",))
LEGACY_ORDERS = table(
    "legacy_orders",
    "id bigint, customer_id bigint, product_code string, total_amount string, order_status string, "
    "order_date string",
    not_null=("id",), primary_key=("id",),
    foreign_keys=(("customer_id", "legacy_customers", "id"), ("product_code", "legacy_products", "code")))
LEGACY_PRODUCTS = table(
    "legacy_products", "code string, description string, unit_price string",
    not_null=("code",), primary_key=("code",))
MODERN_USERS = table(
    "modern_users",
    "uuid string, display_name string, email_address string, subscription_tier bigint, created_at string",
    not_null=("uuid",), primary_key=("uuid",))
MODERN_TRANSACTIONS = table(
    "modern_transactions",
    "id bigint, user_uuid string, item_sku string, amount double, currency string, tx_status bigint, "
    "created_at string",
    not_null=("id",), primary_key=("id",),
    foreign_keys=(("user_uuid", "modern_users", "uuid"), ("item_sku", "modern_catalog", "sku")))
MODERN_CATALOG = table(
    "modern_catalog", "sku string, title string, base_price double",
    not_null=("sku",), primary_key=("sku",))
STAGING_DATA = table("staging_data", "id bigint, item string, cost string, sku_code string")
PRODUCTS_V1 = table(
    "products_v1", "id bigint, name string, price string, category string, supplier string",
    not_null=("id", "name", "price"), primary_key=("id",))
PRODUCTS_V2 = table(
    "products_v2", "id bigint, name string, unit_cost double, category string, brand string, sku string",
    not_null=("id", "name", "unit_cost", "category"), primary_key=("id",))
RUNS = table("runs", "run_id bigint, model string, task string, initial_score double, max_steps bigint")
STEPS = table(
    "steps",
    "run_id bigint, step bigint, raw_response string, submit_final boolean, result string, score double, "
    "error string, execution_ms bigint, query_ops bigint, logged_at timestamp",
    foreign_keys=(("run_id", "runs", "run_id"),))
CONVERSATIONS = table("conversations", "conv_id bigint, turn bigint, role string, text string")

SOURCE_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (
        SALES_RECORDS, LEGACY_CUSTOMERS, LEGACY_ORDERS, LEGACY_PRODUCTS, MODERN_USERS,
        MODERN_TRANSACTIONS, MODERN_CATALOG, STAGING_DATA, PRODUCTS_V1, PRODUCTS_V2, RUNS, STEPS,
        CONVERSATIONS)
}

# In a signature a bare integer primary key does not count as declared not-null, so
# target specs list the id under ``required`` rather than ``not_null``.

# --- Targets of the sales star migration: every column is required. ---
SALESPERSONS = table("salespersons", "id bigint, name string, email string, region string",
                     not_null=("name", "email", "region"), primary_key=("id",), unique=("email",),
                     required=("id",))
CUSTOMERS = table("customers", "id bigint, name string, email string, tier string",
                  not_null=("name", "email", "tier"), primary_key=("id",), unique=("email",),
                  required=("id",))
PRODUCTS = table("products", "id bigint, name string, sku string, category string",
                 not_null=("name", "sku", "category"), primary_key=("id",), unique=("sku",),
                 required=("id",))
SALES = table(
    "sales",
    "id bigint, salesperson_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
    "unit_price double, discount_pct bigint, sale_date string",
    not_null=("salesperson_id", "customer_id", "product_id", "quantity", "unit_price", "discount_pct",
              "sale_date"),
    primary_key=("id",), required=("id",),
    foreign_keys=(("salesperson_id", "salespersons", "id"), ("customer_id", "customers", "id"),
                  ("product_id", "products", "id")))
DATA_ISSUES = table(
    "data_issues",
    "id bigint, source_table string, source_row_id bigint, issue_type string, issue_detail string",
    not_null=("source_table", "source_row_id", "issue_type", "issue_detail"), primary_key=("id",),
    required=("id",))
SALES_STAR_TARGETS = (SALESPERSONS, CUSTOMERS, PRODUCTS, SALES, DATA_ISSUES)

# --- Targets of the two-system consolidation. ---
UNIFIED_CUSTOMERS = table(
    "unified_customers",
    "id bigint, legacy_id bigint, modern_uuid string, name string, email string, phone string, "
    "tier string, source string, created_at string",
    not_null=("tier", "source"), primary_key=("id",))
UNIFIED_PRODUCTS = table(
    "unified_products", "id bigint, code string, title string, price double, source string",
    not_null=("code", "title", "price"), primary_key=("id",), unique=("code",))
UNIFIED_ORDERS = table(
    "unified_orders",
    "id bigint, customer_id bigint, product_id bigint, amount double, currency string, status string, "
    "order_date string, source string",
    not_null=("customer_id", "amount", "currency", "status", "source"), primary_key=("id",),
    foreign_keys=(("customer_id", "unified_customers", "id"),))
MIGRATION_ISSUES = table(
    "migration_issues",
    "id bigint, source_system string, source_table string, source_id string, issue_type string, "
    "resolution string",
    not_null=("source_system", "source_table", "source_id", "issue_type", "resolution"),
    primary_key=("id",), required=("id",))
CONSOLIDATION_TARGETS = (UNIFIED_CUSTOMERS, UNIFIED_PRODUCTS, UNIFIED_ORDERS, MIGRATION_ISSUES)

# --- Targets of the staging cleanse. ---
INVENTORY = table("inventory", "id bigint, name string, price double, sku string",
                  not_null=("name", "price"), primary_key=("id",), unique=("sku",), required=("id",))
INVENTORY_QUARANTINE = table(
    "inventory_quarantine",
    "id bigint, raw_name string, raw_price string, raw_sku string, error_reason string",
    primary_key=("id",))
STAGING_TARGETS = (INVENTORY, INVENTORY_QUARANTINE)

# --- Target of the product version merge. ---
MERGED_PRODUCTS = table(
    "products",
    "id bigint, name string, price double, category string, supplier string, brand string, sku string, "
    "source string",
    not_null=("name", "price", "source"), primary_key=("id",))

# --- Target of the product schema upgrade: the columns of version 2 with soft deletion. ---
UPGRADED_PRODUCTS = TableSpec(
    "products", (*PRODUCTS_V2.columns, ColumnSpec("is_deleted", "bigint", not_null=True, default="0"),
                 ColumnSpec("deleted_at", "string")), primary_key=("id",))
# Rows of version 1 that lack a value the upgraded table requires.
SET_ASIDE_PRODUCTS = table(
    "products_set_aside", "id bigint, name string, price string, category string, supplier string, reason string",
    not_null=("reason",))
