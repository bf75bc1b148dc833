"""Fleet reports over deliveries (``entregas``) and truck readings (``sensores``).

One truck can send a large share of all readings, so ordered work per truck
is cut by calendar day (see :mod:`rutalake.operators.sequences`) and joins
between deliveries and readings are keyed by (truck, day).  Readings are
deduplicated where a report counts distinct readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rutalake.contracts import CRITICAL_LABEL
from rutalake.functions.geo import haversine_km
from rutalake.operators.components import connected_components
from rutalake.operators.sequences import exact_percentiles, gap_runs, running_max
from rutalake.session import stage


def _minutes(start: str, end: str) -> F.Column:
    """(end - start) in minutes as a double, exact to the microsecond."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(6e7)


def _is_critical(col: str = "evento") -> F.Column:
    return F.coalesce(F.col(col) == F.lit(CRITICAL_LABEL), F.lit(False))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings equal in every column counted once."""
    return readings.dropDuplicates()


# ---------------------------------------------------------------- deliveries


def orders_without_delivery(fact: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fact rows marked ENTREGADO whose order has no delivery attempt."""
    delivered = fact.where(F.col("estado") == "ENTREGADO")
    attempted = deliveries.select("id_pedido").where(F.col("id_pedido").isNotNull()).distinct()
    missing = delivered.join(attempted, "id_pedido", "left_anti")
    return missing.groupBy("id_pedido").agg(
        F.max("fecha").alias("fecha"), F.count(F.lit(1)).alias("rows")
    )


def repeated_delivery_attempts(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.groupBy("id_pedido").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("hora_programada").alias("first_planned"),
            F.max("hora_programada").alias("last_planned"),
            F.max(F.col("hora_real").isNotNull()).alias("delivered"),
        ).where(F.col("attempts") >= 2)
    )


def delivery_punctuality_by_zone(deliveries: DataFrame) -> DataFrame:
    done = F.col("hora_real").isNotNull()
    on_time = done & (F.col("hora_real") <= F.col("hora_programada"))
    out = deliveries.groupBy("zona").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(done).alias("completed"),
        F.count_if(on_time).alias("on_time"),
        F.avg(F.when(done, _minutes("hora_programada", "hora_real"))).alias("avg_delay_minutes"),
    )
    return out.select(
        "zona", "attempts", "completed", "on_time",
        (F.col("completed") - F.col("on_time")).alias("late"), "avg_delay_minutes",
    )


def driver_on_time_rate(deliveries: DataFrame) -> DataFrame:
    done = F.col("hora_real").isNotNull()
    out = deliveries.where(F.col("conductor").isNotNull()).groupBy("conductor").agg(
        F.count_if(done).alias("completed"),
        F.count_if(done & (F.col("hora_real") <= F.col("hora_programada"))).alias("on_time"),
        F.count_distinct("vehiculo").alias("vehicles"),
    )
    rate = F.when(F.col("completed") > 0, F.col("on_time").cast("double") / F.col("completed"))
    return out.select("conductor", "completed", "on_time", rate.alias("on_time_rate"), "vehicles")


def delivery_delay_percentiles(deliveries: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of delay per zone (continuous)."""
    delays = deliveries.where(F.col("hora_real").isNotNull()).select(
        "zona", _minutes("hora_programada", "hora_real").alias("delay")
    )
    return exact_percentiles(delays, ["zona"], "delay", {"p50_delay_minutes": 0.5, "p90_delay_minutes": 0.9})


def deliveries_per_vehicle_day(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.where(F.col("vehiculo").isNotNull())
        .groupBy("vehiculo", F.to_date("hora_programada").alias("day")).agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("conductor").alias("drivers"),
            F.count_if(F.col("hora_real").isNotNull()).alias("completed"),
        )
    )


# ---------------------------------------------------------------- readings


def vehicle_daily_temperature(readings: DataFrame) -> DataFrame:
    return distinct_readings(readings).groupBy(
        "vehiculo", F.to_date("timestamp").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperatura").alias("min_temp"),
        F.max("temperatura").alias("max_temp"),
        F.avg("temperatura").alias("avg_temp"),
        F.count_if(_is_critical()).alias("critical"),
    )


def vehicle_last_position(readings: DataFrame) -> DataFrame:
    """Latest positioned reading per truck; ties go to the highest latitude,
    longitude, then temperature (NULL lowest).  A max over a struct combines
    map-side, so a busy truck costs one partial row per task."""
    positioned = readings.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    best = F.max(F.struct("timestamp", "latitud", "longitud", "temperatura")).alias("b")
    return positioned.groupBy("vehiculo").agg(best).select(
        "vehiculo", "b.timestamp", "b.latitud", "b.longitud", "b.temperatura"
    )


def vehicle_activity_summary(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    d = deliveries.where(F.col("vehiculo").isNotNull()).groupBy("vehiculo").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    r = distinct_readings(readings).where(F.col("vehiculo").isNotNull()).groupBy("vehiculo").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(_is_critical()).alias("critical"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )
    out = d.join(r, "vehiculo", "full")
    return out.select(
        "vehiculo",
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("critical", F.lit(0)).cast("long").alias("critical"),
        "first_reading", "last_reading",
    )


def vehicle_trips(readings: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Trips: runs of a truck's readings with no silence longer than ``gap``."""
    instants = distinct_readings(readings).groupBy("vehiculo", "timestamp").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(_is_critical()).alias("critical"))
    runs = gap_runs(instants, ["vehiculo"], "timestamp", gap, out="trip_start")
    return runs.groupBy("vehiculo", "trip_start").agg(
        F.max("timestamp").alias("trip_end"),
        F.sum("readings").alias("readings"),
        F.sum("critical").alias("critical"),
    ).select("vehiculo", "trip_start", "trip_end", "readings", "critical")


def cold_chain_excursions(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive critical instants per truck.

    An instant (truck, time) is critical if any reading at it is labelled
    critical.  Each critical instant belongs to the run opened after the
    latest non-critical instant before it, found by a day-bucketed
    carry-forward; runs are then plain groups.
    """
    crit = _is_critical()
    instants = distinct_readings(readings).groupBy("vehiculo", "timestamp").agg(
        F.max(crit).alias("_critical"),
        F.count_if(crit).alias("_critical_readings"),
        F.max(F.when(crit, F.col("temperatura"))).alias("_peak"),
    )
    marked = running_max(
        instants, ["vehiculo"], ["timestamp"],
        F.when(~F.col("_critical"), F.col("timestamp")), "_last_ok", inclusive=True,
    )
    runs = marked.where("_critical").groupBy("vehiculo", "_last_ok").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.sum("_critical_readings").cast("long").alias("readings"),
        F.max("_peak").alias("max_temp"),
    )
    return runs.select("vehiculo", "start_time", "end_time", "readings", "max_temp")


def reading_gaps_per_vehicle(readings: DataFrame, long_gap_minutes: float = 60.0) -> DataFrame:
    """Per truck and day: readings, longest silence before a reading, and long silences.

    The silence before a reading is the time since the truck's previous
    distinct reading, which may lie on an earlier day; it counts for the day
    of the later reading.  The previous time comes from the day-bucketed
    carry-forward, so a busy truck never lands in one task.
    """
    rows = distinct_readings(readings).where(F.col("vehiculo").isNotNull()).groupBy("vehiculo", "timestamp").agg(
        F.count(F.lit(1)).alias("_readings"))
    with_prev = running_max(rows, ["vehiculo"], ["timestamp"], F.col("timestamp"), "_prev", inclusive=False)
    gap = _minutes("_prev", "timestamp")
    return with_prev.groupBy("vehiculo", F.to_date("timestamp").alias("day")).agg(
        F.sum("_readings").alias("readings"),
        F.greatest(F.max(gap), F.when(F.max("_readings") > 1, F.lit(0.0))).alias("max_gap_minutes"),
        F.count_if(gap > long_gap_minutes).alias("long_gaps"),
    )


def delivery_route_density(deliveries: DataFrame) -> DataFrame:
    """Delivery attempts per zone and hour of the planned time, with completed and late ones."""
    done = F.col("hora_real").isNotNull()
    return deliveries.groupBy("zona", F.hour("hora_programada").alias("hora")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(done).alias("completed"),
        F.count_if(done & (F.col("hora_real") > F.col("hora_programada"))).alias("late"),
    )


def vehicle_daily_distance(readings: DataFrame) -> DataFrame:
    """Kilometres per truck and day from consecutive positions of that day."""
    pos = distinct_readings(readings).where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    pos = pos.withColumn("day", F.to_date("timestamp"))
    w = Window.partitionBy("vehiculo", "day").orderBy("timestamp", "latitud", "longitud")
    steps = pos.select(
        "vehiculo", "day",
        haversine_km(
            F.lag("latitud").over(w), F.lag("longitud").over(w), F.col("latitud"), F.col("longitud")
        ).alias("_km"),
    )
    return steps.groupBy("vehiculo", "day").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"),
    )


def temperature_anomaly_scores(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings at least ``threshold`` sample deviations from their truck's mean."""
    rows = distinct_readings(readings).where(F.col("temperatura").isNotNull())
    stats = rows.groupBy("vehiculo").agg(
        F.avg("temperatura").alias("_mean"), F.stddev_samp("temperatura").alias("_sd"),
        F.count(F.lit(1)).alias("_n"),
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    scored = rows.join(stats, "vehiculo").withColumn(
        "z", (F.col("temperatura") - F.col("_mean")) / F.col("_sd")
    )
    return scored.where(F.abs("z") >= threshold).select("vehiculo", "timestamp", "temperatura", "evento", "z")


def approx_temperature_quantiles_per_vehicle(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = readings.where(F.col("temperatura").isNotNull())
    q = F.percentile_approx("temperatura", [0.5, 0.95], accuracy)
    return rows.groupBy("vehiculo").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "vehiculo", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def _grid_cell(c: str) -> F.Column:
    """Tenth-of-a-degree cell of a coordinate taken as an exact six-place decimal."""
    return F.floor(F.col(c).try_cast("decimal(12,6)") * 10).cast("int")


def alert_grid_heatmap(readings: DataFrame) -> DataFrame:
    """Critical readings per tenth-of-a-degree cell, with the trucks seen there."""
    rows = distinct_readings(readings).where(
        _is_critical() & F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    )
    return rows.groupBy(_grid_cell("latitud").alias("lat_cell"), _grid_cell("longitud").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("critical_readings"),
        F.count_distinct("vehiculo").alias("vehicles"),
    )


# ---------------------------------------------------------------- deliveries x readings


def _with_copies(deliveries: DataFrame) -> DataFrame:
    """Distinct delivery rows with the number of copies of each."""
    return deliveries.groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _expand_copies(df: DataFrame) -> DataFrame:
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies")


def delivery_last_temperature(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join: each completed delivery with the truck's last reading at or before it.

    Deliveries and per-instant readings form one time line per truck; a
    day-bucketed carry-forward finds the latest reading time at or before
    each delivery (readings sort before deliveries at the same instant), and
    the temperature at that instant is joined back by (truck, time).
    """
    done = _with_copies(
        deliveries.where(F.col("hora_real").isNotNull() & F.col("vehiculo").isNotNull())
        .select("id_pedido", "hora_real", "vehiculo")
    )
    instants = (
        readings.where(F.col("temperatura").isNotNull() & F.col("vehiculo").isNotNull())
        .groupBy("vehiculo", "timestamp").agg(F.max("temperatura").alias("temperatura"))
    )
    timeline = instants.select(
        "vehiculo", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("id_pedido"), F.lit(None).cast("long").alias("_copies"),
    ).unionByName(done.select(
        "vehiculo", F.col("hora_real").alias("_t"), F.lit(1).alias("_kind"), "id_pedido", "_copies",
    ))
    carried = running_max(
        timeline, ["vehiculo"], ["_t", "_kind"], F.when(F.col("_kind") == 0, F.col("_t")),
        "reading_time", inclusive=True,
    )
    asof = carried.where(F.col("_kind") == 1).select(
        "id_pedido", F.col("_t").alias("hora_real"), "vehiculo", "reading_time", "_copies"
    )
    temps = instants.select(
        F.col("vehiculo").alias("_v"), F.col("timestamp").alias("_rt"), "temperatura"
    )
    out = asof.join(
        temps, (F.col("vehiculo") == F.col("_v")) & (F.col("reading_time") == F.col("_rt")), "left"
    )
    out = out.select(
        "id_pedido", "hora_real", "vehiculo", "reading_time", "temperatura",
        _minutes("reading_time", "hora_real").alias("lag_minutes"), "_copies",
    )
    return _expand_copies(out)


def _exposed_deliveries(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct completed deliveries with critical readings in their loading window, and how many.

    The window runs from 24 hours before the planned time to the actual time,
    both ends included.  Midnights cut it: running sums over the truck's day
    tell what lies after its start and before its end, and sums per day what
    lies between.  So a delivery costs two rows and one for each whole day,
    however many readings there are.  Only a window within one day is
    compared with single instants.  Distinct rows are told apart by all
    columns of ``deliveries``, so callers pass only those that they need.
    """
    done = _with_copies(deliveries.where(F.col("hora_real").isNotNull() & F.col("vehiculo").isNotNull())).withColumn(
        "_from", F.col("hora_programada") - F.expr("INTERVAL 24 HOURS")).where("_from <= hora_real")
    first, last = F.to_date("_from"), F.to_date("hora_real")
    count, top = F.sum("_n").alias("_n"), F.max("_top").alias("_top")
    instants = distinct_readings(readings).where(_is_critical() & F.col("vehiculo").isNotNull()).groupBy(
        "vehiculo", F.to_date("timestamp").alias("_day"), F.col("timestamp").alias("_at"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.max("temperatura").alias("_top"))

    ends = F.explode(F.array(*(F.struct(F.col(c).alias("_at"), F.lit(c == "_from").alias("_opens")) for c in ("_from", "hora_real"))))
    cut = done.where(first < last).select("vehiculo", F.struct(*done.columns).alias("_delivery"), ends.alias("_end")).select(
        "vehiculo", F.to_date("_end._at").alias("_day"), "_end.*", "_delivery")
    day = Window.partitionBy("vehiculo", "_day")
    until, since = (day.orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.asc("_at"), F.desc("_at")))
    at_ends = cut.unionByName(instants, allowMissingColumns=True).select("_delivery", *(
        F.when(F.col("_opens"), c.over(since)).otherwise(c.over(until)).alias(n) for n, c in (("_n", F.sum("_n")), ("_top", F.max("_top"))))
    ).where("_delivery is not null and _n is not null").select("_delivery.*", "_n", "_top")

    # Sizes are guessed from the rows before they multiply, so a broadcast could be far too large.
    whole_days = done.where(F.date_add(first, 1) < last).withColumn("_day", F.explode(F.sequence(F.date_add(first, 1), F.date_sub(last, 1))))
    between = whole_days.join(instants.groupBy("vehiculo", "_day").agg(count, top).hint("merge"), ["vehiculo", "_day"])
    within = done.where(first == last).withColumn("_day", first).join(instants.hint("merge"), ["vehiculo", "_day"]).where(
        F.col("_at").between(F.col("_from"), F.col("hora_real")))
    found = at_ends.unionByName(between.select(*at_ends.columns)).unionByName(within.select(*at_ends.columns))
    return found.groupBy(*done.columns).agg(count.alias("critical_readings"), top.alias("max_temperature"))


def orders_exposed_to_alerts(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Deliveries whose truck reported critical readings while loaded."""
    needed = deliveries.select("id_pedido", "hora_programada", "hora_real", "vehiculo")
    return _expand_copies(_exposed_deliveries(needed, readings).select(
        "id_pedido", "hora_programada", "vehiculo", "critical_readings", "max_temperature", "_copies"))


def truck_peak_load(deliveries: DataFrame) -> DataFrame:
    """Per truck and day, the most deliveries on board at one instant, and the first such instant.

    A delivery is on board from 24 hours before its planned time to its
    actual time, both ends included.  Loads and unloads are summed per truck
    and instant first.  Each day begins with what is still on board from the
    day before, so a busy truck's days are worked on apart.
    """
    start = F.col("hora_programada") - F.expr("INTERVAL 24 HOURS")
    loads = deliveries.where("vehiculo is not null").select("vehiculo", start.alias("start"), F.col("hora_real").alias("end")).where("start <= end")
    counted = loads.groupBy("vehiculo", "start", "end").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    days = counted.select("vehiculo", "start", "n", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day"))
    carried = days.select("vehiculo", "day", F.col("day").cast("timestamp_ntz").alias("time"),
                          F.when(F.col("day") > F.to_date("start"), F.col("n")).otherwise(none).alias("on"), none.alias("off"))
    loaded = counted.select("vehiculo", F.to_date("start").alias("day"), F.col("start").alias("time"), F.col("n").alias("on"), none.alias("off"))
    unloaded = counted.select("vehiculo", F.to_date("end").alias("day"), F.col("end").alias("time"), none.alias("on"), F.col("n").alias("off"))
    instants = carried.unionAll(loaded).unionAll(unloaded).groupBy("vehiculo", "day", "time").agg(F.sum("on").alias("on"), F.sum("off").alias("off"))
    earlier = Window.partitionBy("vehiculo", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    on_board = F.coalesce(F.sum(F.col("on") - F.col("off")).over(earlier), none) + F.col("on")
    best = F.min(F.struct((-F.col("load")).alias("load"), "time"))
    return instants.withColumn("load", on_board).groupBy("vehiculo", "day").agg(best.alias("best")).select(
        "vehiculo", "day", (-F.col("best.load")).alias("peak"), F.col("best.time").alias("peak_time"))


def driver_vehicle_temperature_exposure(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Per driver, completed deliveries and those whose truck was too warm while it was loaded."""
    drivers = deliveries.where(F.col("conductor").isNotNull()).groupBy("conductor").agg(F.count("hora_real").alias("completed"))
    needed = deliveries.select("conductor", "hora_programada", "hora_real", "vehiculo")
    exposed = _exposed_deliveries(needed, readings).groupBy("conductor").agg(F.sum("_copies").alias("exposed"))
    return drivers.join(exposed, "conductor", "left").select(
        "conductor", "completed", F.coalesce("exposed", F.lit(0)).cast("long").alias("exposed"),
        F.when(F.col("completed") > 0, F.coalesce("exposed", F.lit(0)) / F.col("completed")).alias("exposure_rate"))


def zone_delivery_sla_breaches(deliveries: DataFrame, agreements: DataFrame) -> DataFrame:
    """Per zone, week and promised service, completed deliveries and those later than agreed.

    An order's latest agreement counts; at equal times the smallest tolerance,
    then the smallest service.  A delivery is judged if its agreement has a
    tolerance, and breaches it when it is more minutes late than that.
    """
    def last_if_null(name: str) -> F.Column:
        return F.struct(F.col(name).isNull().alias("missing"), F.col(name).alias("value"))

    # Differences of zone-less times don't depend on the session's time zone.
    latest = F.struct(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - registrado").alias("age"),
                      last_if_null("tolerancia_min").alias("limit"), last_if_null("tipo_entrega").alias("service"))
    agreed = agreements.groupBy(F.col("id_pedido").alias("_order")).agg(F.min(latest).alias("_a")).select(
        "_order", F.col("_a.limit.value").alias("_limit"), F.col("_a.service.value").alias("tipo_entrega"))
    done = deliveries.where(F.col("hora_real").isNotNull()).join(agreed, F.col("id_pedido") == F.col("_order"), "left")
    late = _minutes("hora_programada", "hora_real") > F.col("_limit")
    return done.groupBy("zona", F.date_trunc("week", "hora_programada").cast("date").alias("week_start"), "tipo_entrega").agg(
        F.count(F.lit(1)).alias("completed"), F.count("_limit").alias("judged"), F.count_if(late).alias("breaches"))


# ---------------------------------------------------------------- crews


def fleet_crew_components(deliveries: DataFrame) -> DataFrame:
    """Crews: connected components of the graph that links each driver to each truck they drove.

    A node is a code with its kind, so a driver and a truck may share a code.
    """
    def node(column: str, kind: str) -> F.Column:
        return F.when(F.col(column).isNotNull(), F.struct(F.col(column).alias("code"), F.lit(kind).alias("kind")))

    ends = deliveries.select(node("conductor", "driver").alias("driver"), node("vehiculo", "truck").alias("truck"))
    components = connected_components(ends)
    nodes = ends.select(F.explode(F.array("driver", "truck")).alias("own")).where("own is not null").distinct()
    placed = stage(nodes.join(components, F.col("own") == F.col("node"), "left").select(
        "own", F.coalesce("component", "own").alias("component")), "crews")
    sizes = placed.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    return placed.join(sizes, F.col("component") == F.col("_c")).select(
        F.col("own.code").alias("node"), F.col("own.kind").alias("kind"), F.col("component.code").alias("component"), "component_size")
