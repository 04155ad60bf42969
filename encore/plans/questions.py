"""The store's business questions: staff, customers, managers and playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import as_money
from encore.operators.bitmaps import member_bitmaps, union_sizes
from encore.operators.hierarchy import ancestor_chains
from encore.operators.topk import top_k_first, top_k_per_group, top_k_with_ties
from encore.plans.sales import SALES_LINES_CTE, sales_lines
from encore.runtime import pin

#: Tracks whose buyers are counted by combination, not per playlist.
HITS = 8


def customers_per_employee(store) -> DataFrame:
    """``employee_id, first_name, last_name, customers`` for every employee (0 if none)."""
    served = (
        store.customers.filter(F.col("support_rep_id").isNotNull())
        .groupBy(F.col("support_rep_id").alias("employee_id"))
        .agg(F.countDistinct("customer_id").alias("customers"))
    )
    emps = store.employees.select("employee_id", "first_name", "last_name").dropDuplicates(["employee_id"])
    return emps.join(served, "employee_id", "left").withColumn(
        "customers", F.coalesce(F.col("customers"), F.lit(0)).cast("long")
    )


def top_employee_by_customers(store) -> DataFrame:
    """The employee serving most customers; ties to the smallest id."""
    per = customers_per_employee(store)
    top = top_k_first(per, [F.col("customers").desc(), F.col("employee_id").asc()], 1)
    return top.select("employee_id", "first_name", "last_name", "customers")


def top_employees_by_customers_with_ties(store, k: int = 3) -> DataFrame:
    """Employees with competition rank at most ``k`` by customers served."""
    per = customers_per_employee(store).select("employee_id", "customers")
    return top_k_with_ties(per, "customers", k).select("employee_id", "customers", "rank")


def top_customer_by_tracks(store) -> DataFrame:
    """The customer with most units bought; ties to the smallest id."""
    units = (
        sales_lines(store, header_columns=("customer_id",), line_columns=("quantity",))
        .groupBy("customer_id")
        .agg(F.sum("quantity").cast("long").alias("tracks"))
    )
    top = top_k_first(units, [F.col("tracks").desc(), F.col("customer_id").asc()], 1)
    names = store.customers.select("customer_id", "first_name", "last_name")
    return top.join(names, "customer_id", "left").select("customer_id", "first_name", "last_name", "tracks")


def direct_reports(store) -> DataFrame:
    emps = store.employees.dropDuplicates(["employee_id"])
    counts = (
        emps.filter(F.col("reports_to").isNotNull())
        .groupBy(F.col("reports_to").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    return emps.select("employee_id", "first_name", "last_name", "title").join(counts, "employee_id", "left").withColumn(
        "reports", F.coalesce("reports", F.lit(0)))


def top_manager_by_direct_reports(store) -> DataFrame:
    """The employee with most direct reports; ties to the smallest id."""
    top = top_k_first(direct_reports(store), [F.col("reports").desc(), F.col("employee_id").asc()], 1)
    return top.select("employee_id", "first_name", "last_name", "title", F.col("reports").cast("long"))


def _revenue_per_track(store) -> DataFrame:
    return (
        sales_lines(store, header_columns=(), line_columns=("track_id", "unit_price", "quantity"))
        .groupBy("track_id")
        .agg(F.sum("amount").alias("revenue"))
    )


def playlist_profit(store) -> DataFrame:
    """Revenue of every playlist through sales of the distinct tracks it holds (0 if none).

    Lines are first reduced to one row per track, so the hit track is one
    row before the fan-out through the playlist bridge.
    """
    bridge = store.playlist_tracks.select("playlist_id", "track_id").distinct()
    per_playlist = (
        bridge.join(_revenue_per_track(store), "track_id", "inner")
        .groupBy("playlist_id")
        .agg(F.sum("revenue").alias("profit"))
    )
    playlists = store.playlists.select("playlist_id", "name").dropDuplicates(["playlist_id"])
    return playlists.join(per_playlist, "playlist_id", "left").withColumn(
        "profit", F.coalesce(F.col("profit"), F.lit(0).cast("decimal(38,2)"))
    )


def top_playlists_by_profit(store, k: int = 3) -> DataFrame:
    top = top_k_first(playlist_profit(store), [F.col("profit").desc(), F.col("playlist_id").asc()], k)
    return top.select("rank", "playlist_id", "name", as_money("profit").alias("profit"))


def playlist_buyers(bridge: DataFrame, bought: DataFrame) -> DataFrame:
    """``playlist_id, buyers``: distinct customers who bought any track of a playlist.

    A hit track is on more playlists and has more buyers the larger the tables are,
    so its buyers are not sent to each of them. Playlists and customers are marked
    with the few hits they have. The customers who share a hit with a playlist are counted
    once per combination of marks; only its other buyers go through the bridge, as bitmaps.
    """
    bought = bought.where("customer_id is not null")
    spread = bridge.groupBy("track_id").agg(F.count("*").alias("playlists")).join(
        bought.groupBy("track_id").agg(F.count("*").alias("buyers")), "track_id")
    hits = [r.track_id for r in spread.orderBy(F.desc(F.col("playlists") * F.col("buyers")), "track_id").limit(HITS).collect()]
    place = F.array_position(F.array(*map(F.lit, hits)).cast("array<bigint>"), F.col("track_id"))
    mark = F.coalesce(F.shiftright(F.call_function("shiftleft", F.lit(1), place.cast("int")), 1), F.lit(0))  # 0 for other tracks
    playlists = bridge.groupBy("playlist_id").agg(F.bit_or(mark).alias("held"))
    customers = bought.groupBy("customer_id").agg(F.bit_or(mark).alias("owned"))
    shared = F.col("held").bitwiseAND(F.col("owned")) != 0

    marks = customers.groupBy("owned").agg(F.count("*").alias("n"))
    through_hits = playlists.select("held").distinct().crossJoin(F.broadcast(marks)).where(shared).groupBy("held").agg(F.sum("n").alias("through_hits"))
    others = bought.where(mark == 0).join(customers, "customer_id").select(F.struct("track_id", "owned").alias("part"), "customer_id")
    bitmaps = member_bitmaps(others, "part", "customer_id").select("part.track_id", "part.owned", "word", "bits")
    through_others = union_sizes(bridge.where(mark == 0).join(playlists, "playlist_id").join(bitmaps, "track_id").where(~shared), "playlist_id", "through_others")
    return playlists.join(F.broadcast(through_hits), "held", "left").join(through_others, "playlist_id", "left").select(
        "playlist_id", (F.coalesce("through_hits", F.lit(0)) + F.coalesce("through_others", F.lit(0))).alias("buyers"))


def playlist_revenue(store) -> DataFrame:
    """Tracks, sold tracks, buyers and revenue of every playlist.

    See :func:`playlist_buyers` for how a hit track on many playlists is counted.
    """
    bridge = store.playlist_tracks.select("playlist_id", "track_id").distinct()
    lines = sales_lines(store, header_columns=("customer_id",), line_columns=("track_id", "unit_price", "quantity"))
    bought = pin(lines.groupBy("track_id", "customer_id").agg(F.sum("amount").alias("revenue")))
    held = bridge.join(bought.groupBy("track_id").agg(F.sum("revenue").alias("revenue")), "track_id", "left")
    money = held.groupBy("playlist_id").agg(
        F.countDistinct("track_id").alias("tracks"),
        F.count("revenue").alias("sold_tracks"),
        F.sum("revenue").alias("revenue"),
    )
    buyers = playlist_buyers(bridge, bought)
    playlists = store.playlists.select("playlist_id", "name").dropDuplicates(["playlist_id"])
    return (
        playlists.join(money, "playlist_id", "left")
        .join(buyers, "playlist_id", "left")
        .select(
            "playlist_id",
            "name",
            F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
            F.coalesce("sold_tracks", F.lit(0)).cast("long").alias("sold_tracks"),
            F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
            F.coalesce(as_money("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def store_questions_report(store) -> DataFrame:
    """The four business answers as one table of (question, rank, entity, measure)."""
    def person(first: str, last: str):
        return F.concat_ws(" ", F.col(first), F.col(last))

    rep = top_employee_by_customers(store).select(
        F.lit("top_employee_by_customers").alias("question"), F.lit(1).alias("rank"),
        F.col("employee_id").alias("entity_id"), person("first_name", "last_name").alias("entity_name"),
        F.col("customers").cast("double").alias("measure"),
    )
    buyer = top_customer_by_tracks(store).select(
        F.lit("top_customer_by_tracks").alias("question"), F.lit(1).alias("rank"),
        F.col("customer_id").alias("entity_id"),
        F.when(F.col("first_name").isNull() & F.col("last_name").isNull(), F.lit(None).cast("string"))
        .otherwise(person("first_name", "last_name")).alias("entity_name"),
        F.col("tracks").cast("double").alias("measure"),
    )
    manager = top_manager_by_direct_reports(store).select(
        F.lit("top_manager_by_direct_reports").alias("question"), F.lit(1).alias("rank"),
        F.col("employee_id").alias("entity_id"), person("first_name", "last_name").alias("entity_name"),
        F.col("reports").cast("double").alias("measure"),
    )
    lists = top_playlists_by_profit(store).select(
        F.lit("top_playlists_by_profit").alias("question"), F.col("rank").cast("int").alias("rank"),
        F.col("playlist_id").alias("entity_id"), F.col("name").alias("entity_name"),
        F.col("profit").alias("measure"),
    )
    return rep.unionByName(buyer).unionByName(manager).unionByName(lists).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_tracks_per_genre(store, k: int = 10) -> DataFrame:
    """The ``k`` best-selling tracks of every genre by units (null genre is a group)."""
    units = (
        sales_lines(store, header_columns=(), line_columns=("track_id", "quantity"))
        .groupBy("track_id")
        .agg(F.sum("quantity").cast("long").alias("units"))
    )
    genres = F.broadcast(store.genres.select("genre_id", F.col("name").alias("genre")))
    tracks = store.tracks.select("track_id", "genre_id").join(genres, "genre_id", "left")
    sold = units.join(tracks, "track_id", "inner")
    top = top_k_per_group(sold, ["genre"], [F.col("units").desc(), F.col("track_id").asc()], k)
    return top.select("genre", "rank", "track_id", "units")


def management_chain(store) -> DataFrame:
    """Every (employee, manager, level) on the employee's chain of managers."""
    emps = store.employees.select("employee_id", "reports_to").dropDuplicates(["employee_id"])
    chains = ancestor_chains(emps, "employee_id", "reports_to")
    return chains.select("employee_id", F.col("ancestor").alias("manager_id"), "level")


def _revenue_per_rep(store) -> DataFrame:
    reps = store.customers.select("customer_id", "support_rep_id").filter(F.col("support_rep_id").isNotNull())
    lines = sales_lines(store, header_columns=("customer_id",), line_columns=("unit_price", "quantity"), customers=reps)
    return lines.groupBy(F.col("support_rep_id").alias("employee_id")).agg(
        F.sum("amount").alias("own"),
        F.countDistinct("invoice_id").alias("invoices"),
        F.countDistinct("customer_id").alias("buyers"),
    )


def support_rep_revenue(store) -> DataFrame:
    """Customers, buyers, invoices and revenue of each employee's customers."""
    per = customers_per_employee(store).select("employee_id", "customers")
    money = _revenue_per_rep(store)
    return per.join(money, "employee_id", "left").select(
        "employee_id",
        "customers",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce(as_money("own"), F.lit(0.0)).alias("revenue"),
    )


def team_revenue_rollup(store) -> DataFrame:
    """Own revenue and revenue of everyone under each employee, directly or not."""
    emps = store.employees.select("employee_id").dropDuplicates(["employee_id"])
    own = emps.join(_revenue_per_rep(store).select("employee_id", "own"), "employee_id", "left").withColumn(
        "own", F.coalesce(F.col("own"), F.lit(0).cast("decimal(38,2)"))
    )
    chains = management_chain(store)
    below = (
        chains.join(own, "employee_id", "inner")
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("_members"), F.sum("own").alias("_under"))
    )
    return own.join(below, "employee_id", "left").select(
        "employee_id",
        (F.lit(1) + F.coalesce("_members", F.lit(0))).cast("long").alias("team_size"),
        as_money("own").alias("own_revenue"),
        as_money(F.col("own") + F.coalesce(F.col("_under"), F.lit(0))).alias("team_revenue"),
    )


# -- SQL checks -----------------------------------------------------------------

#: Employee serving most customers.
TOP_EMPLOYEE_BY_CUSTOMERS_SQL = """
WITH s AS (SELECT support_rep_id AS employee_id, COUNT(DISTINCT customer_id) AS n FROM customers
           WHERE support_rep_id IS NOT NULL GROUP BY 1)
SELECT e.employee_id, e.first_name, e.last_name, CAST(COALESCE(s.n, 0) AS BIGINT) AS customers
FROM employees e LEFT JOIN s USING (employee_id)
ORDER BY customers DESC, employee_id LIMIT 1"""

#: Top three employees by customers with ties at the cut.
TOP_EMPLOYEES_BY_CUSTOMERS_WITH_TIES_SQL = """
WITH s AS (SELECT support_rep_id AS employee_id, COUNT(DISTINCT customer_id) AS n FROM customers
           WHERE support_rep_id IS NOT NULL GROUP BY 1),
p AS (SELECT e.employee_id, CAST(COALESCE(s.n, 0) AS BIGINT) AS customers FROM employees e LEFT JOIN s USING (employee_id)),
r AS (SELECT employee_id, customers, CAST(RANK() OVER (ORDER BY customers DESC) AS INTEGER) AS rank FROM p)
SELECT * FROM r WHERE rank <= 3"""

#: Customer with most units bought.
TOP_CUSTOMER_BY_TRACKS_SQL = "WITH " + SALES_LINES_CTE + """,
u AS (SELECT customer_id, CAST(SUM(quantity) AS BIGINT) AS tracks FROM sl GROUP BY 1 ORDER BY tracks DESC, customer_id LIMIT 1)
SELECT u.customer_id, c.first_name, c.last_name, u.tracks FROM u LEFT JOIN customers c USING (customer_id)"""

#: Manager with most direct reports.
TOP_MANAGER_BY_DIRECT_REPORTS_SQL = """
WITH d AS (SELECT reports_to AS employee_id, COUNT(*) AS reports FROM employees WHERE reports_to IS NOT NULL GROUP BY 1)
SELECT e.employee_id, e.first_name, e.last_name, e.title, CAST(d.reports AS BIGINT) AS reports
FROM employees e JOIN d USING (employee_id) ORDER BY reports DESC, employee_id LIMIT 1"""

_PLAYLIST_PROFIT_CTE = SALES_LINES_CTE + """,
pt AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks),
tr AS (SELECT track_id, SUM(amount) AS rev FROM sl GROUP BY 1),
pp AS (SELECT p.playlist_id, p.name, COALESCE(SUM(tr.rev), 0) AS profit
       FROM playlists p LEFT JOIN pt USING (playlist_id) LEFT JOIN tr USING (track_id) GROUP BY 1, 2)"""

#: Three playlists whose tracks earned most.
TOP_PLAYLISTS_BY_PROFIT_SQL = "WITH " + _PLAYLIST_PROFIT_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY profit DESC, playlist_id) AS INTEGER) AS rank, playlist_id, name,
       CAST(profit AS DOUBLE) AS profit
FROM pp ORDER BY profit DESC, playlist_id LIMIT 3"""

#: Tracks, sold tracks, buyers and revenue per playlist.
PLAYLIST_REVENUE_SQL = "WITH " + SALES_LINES_CTE + """,
pt AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks),
tr AS (SELECT track_id, SUM(amount) AS rev FROM sl GROUP BY 1),
a AS (SELECT pt.playlist_id, COUNT(*) AS tracks, COUNT(tr.rev) AS sold_tracks, SUM(tr.rev) AS revenue
      FROM pt LEFT JOIN tr USING (track_id) GROUP BY 1),
b AS (SELECT pt.playlist_id, COUNT(DISTINCT sl.customer_id) AS buyers FROM pt JOIN sl USING (track_id) GROUP BY 1)
SELECT p.playlist_id, p.name, CAST(COALESCE(a.tracks, 0) AS BIGINT) AS tracks,
       CAST(COALESCE(a.sold_tracks, 0) AS BIGINT) AS sold_tracks, CAST(COALESCE(b.buyers, 0) AS BIGINT) AS buyers,
       COALESCE(CAST(a.revenue AS DOUBLE), 0.0) AS revenue
FROM playlists p LEFT JOIN a USING (playlist_id) LEFT JOIN b USING (playlist_id)"""

#: Ten best-selling tracks per genre.
TOP_TRACKS_PER_GENRE_SQL = "WITH " + SALES_LINES_CTE + """,
u AS (SELECT track_id, CAST(SUM(quantity) AS BIGINT) AS units FROM sl GROUP BY 1),
g AS (SELECT g.name AS genre, u.track_id, u.units FROM u JOIN tracks t USING (track_id)
      LEFT JOIN genres g ON g.genre_id = t.genre_id),
r AS (SELECT genre, CAST(ROW_NUMBER() OVER (PARTITION BY genre ORDER BY units DESC, track_id) AS INTEGER) AS rank,
             track_id, units FROM g)
SELECT * FROM r WHERE rank <= 10"""

#: Full chain of managers of every employee.
MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE ch(employee_id, manager_id, level, path) AS (
  SELECT e.employee_id, e.reports_to, 1, [e.employee_id, e.reports_to]
  FROM employees e JOIN employees m ON m.employee_id = e.reports_to
  WHERE e.reports_to <> e.employee_id
  UNION ALL
  SELECT ch.employee_id, e.reports_to, ch.level + 1, list_append(ch.path, e.reports_to)
  FROM ch JOIN employees e ON e.employee_id = ch.manager_id
  JOIN employees m ON m.employee_id = e.reports_to
  WHERE NOT list_contains(ch.path, e.reports_to)
)
SELECT employee_id, manager_id, CAST(level AS INTEGER) AS level FROM ch"""

_REP_REVENUE_CTE = SALES_LINES_CTE + """,
rr AS (SELECT c.support_rep_id AS employee_id, SUM(sl.amount) AS own,
              COUNT(DISTINCT sl.invoice_id) AS invoices, COUNT(DISTINCT sl.customer_id) AS buyers
       FROM sl JOIN customers c USING (customer_id) WHERE c.support_rep_id IS NOT NULL GROUP BY 1),
cc AS (SELECT support_rep_id AS employee_id, COUNT(DISTINCT customer_id) AS customers FROM customers GROUP BY 1)"""

#: Customers, buyers, invoices and revenue per support employee.
SUPPORT_REP_REVENUE_SQL = "WITH " + _REP_REVENUE_CTE + """
SELECT e.employee_id, CAST(COALESCE(cc.customers, 0) AS BIGINT) AS customers,
       CAST(COALESCE(rr.buyers, 0) AS BIGINT) AS buyers, CAST(COALESCE(rr.invoices, 0) AS BIGINT) AS invoices,
       COALESCE(CAST(rr.own AS DOUBLE), 0.0) AS revenue
FROM employees e LEFT JOIN cc USING (employee_id) LEFT JOIN rr USING (employee_id)"""

#: Own and team revenue per employee.
TEAM_REVENUE_ROLLUP_SQL = "WITH RECURSIVE " + _REP_REVENUE_CTE + """,
ch(employee_id, manager_id, path) AS (
  SELECT e.employee_id, e.reports_to, [e.employee_id, e.reports_to]
  FROM employees e JOIN employees m ON m.employee_id = e.reports_to WHERE e.reports_to <> e.employee_id
  UNION ALL
  SELECT ch.employee_id, e.reports_to, list_append(ch.path, e.reports_to)
  FROM ch JOIN employees e ON e.employee_id = ch.manager_id JOIN employees m ON m.employee_id = e.reports_to
  WHERE NOT list_contains(ch.path, e.reports_to)
),
own AS (SELECT e.employee_id, COALESCE(rr.own, 0) AS own FROM employees e LEFT JOIN rr USING (employee_id)),
team AS (SELECT ch.manager_id AS employee_id, COUNT(*) AS members, SUM(own.own) AS under
         FROM ch JOIN own ON own.employee_id = ch.employee_id GROUP BY 1)
SELECT own.employee_id, CAST(1 + COALESCE(team.members, 0) AS BIGINT) AS team_size,
       CAST(own.own AS DOUBLE) AS own_revenue, CAST(own.own + COALESCE(team.under, 0) AS DOUBLE) AS team_revenue
FROM own LEFT JOIN team USING (employee_id)"""
