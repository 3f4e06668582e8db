"""Every stop of every trip table on the landed pages, as typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.functions.markup import element_text, elements
from fleetcrumbs.functions.once import with_computed
from fleetcrumbs.sources.stop_pages import header_cells, stop_html_sections, usable_pages

# The columns of a trip table in order.
VISIT_FIELDS = {
    "vehicle_number": "bigint", "leave_time": "bigint", "train": "string", "route_number": "bigint", "direction": "int",
    "service_key": "string", "stop_time": "bigint", "arrive_time": "bigint", "dwell": "bigint", "location_id": "bigint",
    "door": "bigint", "ons": "bigint", "offs": "bigint", "estimated_load": "bigint",
}
VISIT_COLUMNS = {"trip_id": "bigint", "stop_no": "int", "service_date": "date", **VISIT_FIELDS}
VISIT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in VISIT_COLUMNS.items())
_DATE = r"TRIP [0-9]+.*?([0-9]{4}-[0-9]{2}-[0-9]{2})"


def stop_rows(pages: DataFrame, roster: DataFrame) -> DataFrame:
    """Each stop row of each trip table of the usable pages, with its fields and whether it is ``accepted``.

    A row is refused if it or its header has not one cell per column, or a number is not an optional ``-`` and digits
    that fit the column.  ``row_html`` keeps the row as it was written.
    """
    sections = stop_html_sections(usable_pages(pages, roster))
    tables = with_computed(sections, rows=elements("table_html", "tr"))
    rows = tables.select(
        "page_id", "fetched_at", "vehicle_id", "section_no", "trip_id", header_cells(F.col("rows")[0]).alias("n_header"),
        F.try_to_date(F.nullif(F.regexp_extract("heading", f"(?s){_DATE}", 1), F.lit("")), "yyyy-MM-dd").alias("service_date"),
        F.posexplode("rows").alias("stop_no", "row_html")).where("stop_no > 0")
    read = with_computed(rows, cells=F.transform(elements("row_html", "td"), element_text))
    accepted = (F.size("cells") == len(VISIT_FIELDS)) & (F.col("n_header") == len(VISIT_FIELDS)) & F.col("trip_id").isNotNull()
    fields = []
    for i, (name, kind) in enumerate(VISIT_FIELDS.items()):
        cell = F.get("cells", F.lit(i))
        if kind != "string":
            accepted &= cell.rlike(r"^-?[0-9]+$") & cell.try_cast(kind).isNotNull()
        fields.append(cell.try_cast(kind).alias(name))
    return read.select("page_id", "fetched_at", "vehicle_id", "section_no", "trip_id", F.col("stop_no").cast("int"), "service_date",
                       *fields, "row_html", F.coalesce(accepted, F.lit(False)).alias("accepted"))


def _section() -> Column:
    return F.struct("fetched_at", "page_id", "section_no")


def stop_visits(rows: DataFrame) -> DataFrame:
    """The accepted rows of each trip's first section that has any."""
    accepted = rows.where("accepted")
    first = accepted.groupBy("trip_id").agg(F.min(_section()).alias("first_section"))
    return (accepted.join(first, "trip_id").where(_section().eqNullSafe(F.col("first_section")))
            .select(*VISIT_COLUMNS))
