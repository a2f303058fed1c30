"""Ready-made jobs: one function per published result table.

Every job takes a ``SparkSession`` and the folder that holds the input tables
(``pings.parquet``, ``zone_allowlist.parquet``, ``zone_clusters.parquet``)
and returns the result as a lazy DataFrame over the whole of those tables.
Jobs that write files first (backfills, round trips, full runs) write into a
fresh folder under the session's checkpoint folder and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.functions.devices import with_short_ids
from pingflow.operators import (
    approx,
    balance,
    chains,
    contacts,
    counts,
    disclosure,
    flows,
    graph,
    homes,
    prepare,
    quality,
    regions,
    stays,
    visits,
)
from pingflow.plans import daily
from pingflow.session import cut_lineage, scratch_path, store
from pingflow.sources import files
from pingflow.sources.pings import read_lookup, read_pings, table_path

MEXICO_CITY = "America/Mexico_City"
# Devices that opted out share this id.
SHARED_ID = "00000000-0000-0000-0000-000000000000"


def _pings(spark: SparkSession, tables: str, **kw) -> DataFrame:
    return read_pings(spark, table_path(tables, "pings"), **kw)


def _allowlist(spark: SparkSession, tables: str) -> DataFrame:
    return read_lookup(spark, table_path(tables, "zone_allowlist"))


def _clusters(spark: SparkSession, tables: str) -> DataFrame:
    return read_lookup(spark, table_path(tables, "zone_clusters"))


# ---------------------------------------------------------------- sources


def ping_scan_range(spark: SparkSession, tables: str, start=None, end=None, dates=None) -> DataFrame:
    """The ping lake for an inclusive range of partition days (all by default)."""
    return _pings(spark, tables, start=start, end=end, dates=dates)


def available_days(
    spark: SparkSession, tables: str, start="2020-03-01", end="2020-04-30"
) -> DataFrame:
    """Days of the range that hold ping data."""
    from pingflow.sources.pings import available_dates

    return available_dates(_pings(spark, tables), start, end)


def lookup_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cluster lookup as headed CSV and load it back, all values strings."""
    out = scratch_path(spark, "lookup")
    _clusters(spark, tables).select(F.col("cvegeo").alias("CVEGEO"), "cluster").write.options(**files.CSV_OPTIONS).csv(out)
    return read_lookup(spark, out, fmt="csv").select("cvegeo", "cluster")


def daily_csv_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Write first-ping counts as named daily CSVs and read them back by file name."""
    out = scratch_path(spark, "daily-csv")
    built = counts.home_counts(homes.first_ping_home(with_short_ids(_pings(spark, tables)), key="full"))
    files.write_named_daily_csv(
        built, out, "conteo_home_primer_ping", order_by=[F.desc("num_dispositivos"), "cve_mun_full"]
    )
    return files.read_daily_csv(spark, f"{out}/*.csv", daily.COUNT_SCHEMA)


def parquet_panel_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the home panel as Parquet by date (twice, replacing days) and read it back."""
    out = scratch_path(spark, "panel")
    panel = store(homes.home_panel(homes.first_ping_home(_pings(spark, tables), key="block")), "homes")
    files.write_parquet(panel, out)
    files.write_parquet(panel, out)
    return spark.read.parquet(out).select("date", "year", "month", "day", "caid", "ageb")


# ------------------------------------------------------------ preparation


def zone_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every ping with its four zone keys."""
    return prepare.with_all_keys(_pings(spark, tables))


def located_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Pings with known state and municipality, keyed by the padded municipality."""
    return prepare.located_zones(_pings(spark, tables), "full")


def allowlisted_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Pings in allow-listed blocks."""
    p = prepare.restrict_to_zones(_pings(spark, tables), _allowlist(spark, tables))
    return p.select("date", "caid", "utc_timestamp", "cvegeo")


def night_pings(spark: SparkSession, tables: str, start_hour=0, end_hour=5, tz="UTC") -> DataFrame:
    """Pings inside a clock window of their own partition day."""
    return prepare.within_hours(_pings(spark, tables), start_hour, end_hour, tz)


def zone_key_normalization(spark: SparkSession, tables: str) -> DataFrame:
    """Raw state-municipality keys and their five-character form."""
    return prepare.zone_key_normalization(_pings(spark, tables))


def zone_catalog_extract(spark: SparkSession, tables: str, dates=None) -> DataFrame:
    """Distinct blocks seen in the pings, as a new allow-list."""
    return prepare.zone_catalog(_pings(spark, tables), dates)


# ------------------------------------------------------------------ homes


def block_first_ping_homes(spark: SparkSession, tables: str) -> DataFrame:
    """Block of each device's first ping per day, null blocks kept."""
    return homes.first_ping_home(_pings(spark, tables), key="block")


def allowlist_first_ping_homes(spark: SparkSession, tables: str) -> DataFrame:
    """Block of each device's first allow-listed ping per day."""
    return homes.first_ping_home(_pings(spark, tables), key="block", zones=_allowlist(spark, tables))


def municipal_first_ping_homes(spark: SparkSession, tables: str) -> DataFrame:
    """Bare municipality code of each device's first ping per day, nulls kept."""
    return homes.first_ping_home(_pings(spark, tables), key="municipality")


def home_panel_join(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Daily first-ping block homes stacked over a range, with date parts."""
    return homes.home_panel(homes.first_ping_home(_pings(spark, tables), key="block"), start, end)


def hybrid_home_daily(spark: SparkSession, tables: str, end_hour: int = 5) -> DataFrame:
    """Hybrid home municipality per device and day."""
    return homes.hybrid_home(_pings(spark, tables), end_hour=end_hour)


def night_dwell_home(spark: SparkSession, tables: str, end_hour: int = 8) -> DataFrame:
    """Night-dwell home municipality per device and day; no row without a pair."""
    return homes.dwell_home(_pings(spark, tables), end_hour=end_hour)


def night_dwell_time(spark: SparkSession, tables: str, end_hour: int = 8) -> DataFrame:
    """Night dwell seconds per device, day and municipality."""
    return homes.dwell_time(_pings(spark, tables), end_hour=end_hour)


def home_summary_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Devices with a first-ping block home and distinct home blocks per day."""
    return homes.home_summary(homes.first_ping_home(_pings(spark, tables), key="block"))


def large_home_devices(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Devices whose first-ping home block holds at least ``min_devices`` devices."""
    return homes.filter_small_homes(homes.first_ping_home(_pings(spark, tables), key="block"), min_devices)


def monthly_modal_home(spark: SparkSession, tables: str) -> DataFrame:
    """Per month and device, the hybrid home held on most days."""
    return counts.modal_home(homes.hybrid_home(_pings(spark, tables), end_hour=5))


def daily_home_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Devices whose hybrid home changed from the previous day."""
    return counts.home_moves(homes.hybrid_home(_pings(spark, tables), end_hour=5))


# ----------------------------------------------------------------- counts


def hybrid_home_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship: residents per municipality by 00:00-05:00 UTC dwell, else first ping."""
    return counts.home_counts(homes.hybrid_home(with_short_ids(_pings(spark, tables)), end_hour=5))


def hybrid_home_counts_8h(spark: SparkSession, tables: str) -> DataFrame:
    """Hybrid residents with the 00:00-08:00 UTC night."""
    return counts.home_counts(homes.hybrid_home(with_short_ids(_pings(spark, tables)), end_hour=8))


def hybrid_home_counts_local_time(spark: SparkSession, tables: str) -> DataFrame:
    """Hybrid residents with the night read in Mexico City local time."""
    return counts.home_counts(homes.hybrid_home(with_short_ids(_pings(spark, tables)), end_hour=5, tz=MEXICO_CITY))


def first_ping_home_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per padded municipality of their first located ping."""
    return counts.home_counts(homes.first_ping_home(with_short_ids(_pings(spark, tables)), key="full"))


def night_dwell_home_counts_5h(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per municipality with a 00:00-05:00 UTC dwell home."""
    return counts.home_counts(homes.dwell_home(with_short_ids(_pings(spark, tables)), end_hour=5))


def night_dwell_home_counts_8h(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per municipality with a 00:00-08:00 UTC dwell home."""
    return counts.home_counts(homes.dwell_home(with_short_ids(_pings(spark, tables)), end_hour=8))


def municipio_device_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per state_municipality label as stored, by first located ping."""
    return counts.home_counts(homes.first_ping_home(with_short_ids(_pings(spark, tables)), key="underscore"), "municipio")


def bare_municipality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per bare municipality code of their first ping, nulls kept."""
    return counts.home_counts(homes.first_ping_home(with_short_ids(_pings(spark, tables)), key="municipality"), "cve_mun")


def block_home_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per block of their first ping, null blocks as a group."""
    return counts.home_counts(homes.first_ping_home(with_short_ids(_pings(spark, tables)), key="block"), "home")


def activation_split_report(spark: SparkSession, tables: str) -> DataFrame:
    """Devices first located before / at-or-after 08:00 UTC per day."""
    return counts.activation_split(_pings(spark, tables), cutoff_hour=8)


def home_method_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """08:00 dwell, 05:00 dwell and first-ping counts side by side."""
    return counts.method_comparison(_pings(spark, tables))


def zone_presence_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct devices and pings per day and municipality."""
    return counts.zone_presence(_pings(spark, tables))


def hourly_zone_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct devices per municipality and hour of the partition day."""
    return counts.hourly_presence(_pings(spark, tables))


def stay_home_report(spark: SparkSession, tables: str) -> DataFrame:
    """Share of residents that never left their home municipality, next to a week earlier."""
    return counts.stay_home(_pings(spark, tables))


def home_method_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Agreement of hybrid and first-ping homes per day."""
    return counts.method_agreement(_pings(spark, tables))


def count_invariants_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day totals of the home methods; fails when an invariant breaks."""
    return counts.require_all(counts.count_invariants(_pings(spark, tables)), "ok", "count invariants")


def home_counts_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship counts written by a stopped run and a restart; returns the output."""
    out = scratch_path(spark, "counts-backfill")
    pings = _pings(spark, tables)
    daily.daily_counts_backfill(pings, out, "hybrid_05", dt.date(2020, 3, 23), dt.date(2020, 3, 29))
    daily.daily_counts_backfill(pings, out, "hybrid_05")
    return daily.read_counts(spark, out)


# ------------------------------------------------------------------ flows


def zone_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Every move of a device between municipalities on a day."""
    return flows.transitions(_pings(spark, tables), "underscore")


def od_flows_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily origin-destination matrix on the state_municipality label."""
    return flows.od_matrix(_pings(spark, tables), "underscore")


def od_flows_bare_code(spark: SparkSession, tables: str) -> DataFrame:
    """Daily origin-destination matrix on the bare municipality code."""
    return flows.od_matrix(_pings(spark, tables), "municipality")


def od_flows_full_key(spark: SparkSession, tables: str) -> DataFrame:
    """Daily origin-destination matrix on the padded state-municipality key."""
    return flows.od_matrix(_pings(spark, tables), "full")


def od_flows_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly origin-destination matrix."""
    return flows.od_monthly(flows.od_matrix(_pings(spark, tables), "underscore"))


def od_flows_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Transitions per hour of the partition day in which they end."""
    return flows.od_by_hour(_pings(spark, tables), "underscore")


def od_node_metrics_daily(spark: SparkSession, tables: str) -> DataFrame:
    """In and out degree and strength per municipality and day."""
    return flows.node_metrics(flows.od_matrix(_pings(spark, tables), "underscore"))


def od_edge_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Daily edges with frame numbers and drawing widths."""
    return flows.edge_frames(cut_lineage(flows.od_matrix(_pings(spark, tables), "underscore")))


def od_node_universe(spark: SparkSession, tables: str) -> DataFrame:
    """All municipalities that are an endpoint on any day."""
    return flows.node_universe(flows.od_matrix(_pings(spark, tables), "underscore"))


def top_od_pairs(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten heaviest pairs per day."""
    return flows.top_pairs(flows.od_matrix(_pings(spark, tables), "underscore"), k)


def od_balance_check(spark: SparkSession, tables: str) -> DataFrame:
    """Degree and strength sums per day; fails when a day is unbalanced."""
    od = cut_lineage(flows.od_matrix(_pings(spark, tables), "underscore"))
    return counts.require_all(flows.od_balance(od), "balanced", "flow balance")


def od_flows_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Daily flows written by a stopped run and a restart; returns the output."""
    out = scratch_path(spark, "flows-backfill")
    pings = _pings(spark, tables)
    daily.daily_flows_backfill(pings, out, "underscore", dt.date(2020, 3, 30), dt.date(2020, 4, 5))
    daily.daily_flows_backfill(pings, out, "underscore")
    return daily.read_flows(spark, out)


def od_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted PageRank of each municipality per day."""
    od = flows.od_matrix(_pings(spark, tables), "underscore")
    ranks = graph.pagerank_by_graph(od, src="origen", dst="destino", weight="peso")
    return ranks.select("date", F.col("node").alias("zone"), "rank")


def od_weak_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of municipalities connected by any movement per day."""
    od = flows.od_matrix(_pings(spark, tables), "underscore")
    comp = graph.connected_components(od, src="origen", dst="destino")
    return comp.select("date", F.col("node").alias("zone"), "component")


def mobility_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Municipalities grouped by the movement between them, beginning with the states."""
    return regions.mobility_regions(flows.od_matrix(_pings(spark, tables), "full"), F.substring("zone", 1, 2))


def od_effective_distance(spark: SparkSession, tables: str, source: str | None = None) -> DataFrame:
    """How far each municipality lies from the busiest one in terms of movement."""
    return flows.effective_distance(flows.od_matrix(_pings(spark, tables), "full"), source)


def device_stays(spark: SparkSession, tables: str) -> DataFrame:
    """Every stay of a device in a municipality with the move that ended it."""
    return stays.device_stays(prepare.located_zones(_pings(spark, tables).where(~quality.broken_clock()), "full"))


def municipal_daily_run(spark: SparkSession, tables: str) -> DataFrame:
    """All municipal results written to files: a part of the days first, then the rest; returns the summary."""
    out = scratch_path(spark, "municipal-run")
    pings = _pings(spark, tables)
    daily.municipal_daily_run(pings, out, end=dt.date(2020, 3, 26))
    return daily.municipal_daily_run(pings, out)


# ----------------------------------------------------------------- visits


def monthly_visit_network(spark: SparkSession, tables: str) -> DataFrame:
    """Visits labelled with each device's allow-listed first-ping home."""
    pings = _pings(spark, tables)
    day_homes = homes.first_ping_home(pings, key="block", zones=_allowlist(spark, tables))
    return visits.visit_network(pings, day_homes)


def monthly_visit_network_unrestricted(spark: SparkSession, tables: str) -> DataFrame:
    """Visits labelled with each device's first-ping block home, null homes kept."""
    pings = _pings(spark, tables)
    return visits.visit_network(pings, homes.first_ping_home(pings, key="block"))


def _totals(spark: SparkSession, tables: str) -> DataFrame:
    return visits.visit_totals(monthly_visit_network_unrestricted(spark, tables))


def visit_totals_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly pings from each home block to each location block."""
    return _totals(spark, tables)


def visit_share_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each location's visits from each home, with the home's cluster."""
    return visits.visit_share_by_zone(_totals(spark, tables), _clusters(spark, tables))


def visit_share_by_cluster(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster rollup of visit shares, one row per distinct weight."""
    return visits.visit_share_by_cluster(_totals(spark, tables), _clusters(spark, tables))


def visit_share_by_cluster_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster rollup of visit shares, one row per cluster and location."""
    return visits.visit_share_by_cluster(_totals(spark, tables), _clusters(spark, tables), merge_weights=True)


def resident_visit_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Per month and home block: locations, device-days and pings of its residents."""
    return visits.visit_reach(monthly_visit_network_unrestricted(spark, tables))


def monthly_visit_run(spark: SparkSession, tables: str) -> DataFrame:
    """The study area's monthly outputs written to files; returns the shares by home block."""
    out = scratch_path(spark, "visit-run")
    return daily.monthly_visit_run(_pings(spark, tables), out, _allowlist(spark, tables), _clusters(spark, tables))


def block_visit_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per study-area block, the share of its pings from each visiting home municipality."""
    pings = _pings(spark, tables)
    return visits.block_profiles(pings, homes.first_ping_home(pings, key="block"), _allowlist(spark, tables))


# --------------------------------------------------------------- contacts


def _block_homes(pings: DataFrame) -> DataFrame:
    return store(homes.first_ping_home(pings, key="block", with_time=True), "homes")


def cell_occupancy(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Pings per five-minute window, block and home of large-home residents."""
    pings = with_short_ids(_pings(spark, tables))
    residents = homes.filter_small_homes(_block_homes(pings), min_devices)
    return contacts.occupancy(pings, residents)


def contact_network_all_zones(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Daily co-presence network over all blocks, from the first ping of the calendar day on."""
    return daily.all_zone_contacts_run(_pings(spark, tables), scratch_path(spark, "contacts"), min_devices)


def contact_network_allowlist(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Daily co-presence network of the allow-listed study area."""
    pings = prepare.restrict_to_zones(_pings(spark, tables), _allowlist(spark, tables))
    return contacts.contact_network(pings, _block_homes(pings), min_devices)


def contact_network_distinct_devices(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Daily co-presence network counting devices per home and cell."""
    pings = with_short_ids(_pings(spark, tables))
    return contacts.contact_network(pings, _block_homes(pings), min_devices, distinct_devices=True)


def contact_network_full_day(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Daily co-presence network with 288 windows."""
    pings = with_short_ids(_pings(spark, tables))
    return contacts.contact_network(pings, _block_homes(pings), min_devices, n_windows=288)


def contact_totals_by_home(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Per day and home: self and cross contact weight, partners and blocks."""
    return contacts.contact_totals(contact_network_all_zones(spark, tables, min_devices))


def contact_components(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """Groups of home blocks linked by co-presence per day."""
    comp = graph.connected_components(contact_network_all_zones(spark, tables, min_devices), src="home1", dst="home2")
    return comp.select("date", F.col("node").alias("home"), "component")


def contact_cores(spark: SparkSession, tables: str, min_devices: int = 50) -> DataFrame:
    """How deep each home block sits in the core of the day's contact network."""
    cores = graph.core_numbers(contact_network_all_zones(spark, tables, min_devices), "home1", "home2")
    return cores.select("date", F.col("node").alias("home"), "core")


def exposure_chains(spark: SparkSession, tables: str, source: str | None = None) -> DataFrame:
    """How far an exposure among the residents of the largest home block could travel."""
    sound = ~quality.broken_clock() & (F.col("caid") != SHARED_ID)
    return chains.exposure_chains(_pings(spark, tables).where(sound), source)


def single_day_run(spark: SparkSession, tables: str, day: str = "2020-03-30", min_devices: int = 50) -> DataFrame:
    """One day of homes, contacts and visits written to files; returns the contacts."""
    return daily.single_day_run(spark, table_path(tables, "pings"), scratch_path(spark, "day"), day, min_devices)


# ---------------------------------------------------------------- quality


def ping_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day counts of the lake's known defects."""
    return quality.quality_report(_pings(spark, tables))


def ping_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined rows with their reason."""
    return quality.quarantined(_pings(spark, tables))


def lake_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """The lake rebuilt with each ping once, on the day of its timestamp."""
    return daily.lake_rebuild_run(_pings(spark, tables), scratch_path(spark, "lake"))


# ------------------------------------------------------------ approximate


def approx_daily_active_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct devices per day."""
    return approx.approx_daily_devices(_pings(spark, tables))


def approx_zone_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct devices per day and municipality."""
    return approx.approx_zone_presence(_pings(spark, tables))


def approx_night_dwell_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quantiles of the 00:00-08:00 UTC dwell values per day."""
    return approx.approx_dwell_quantiles(_pings(spark, tables), end_hour=8)


# ---------------------------------------------------------------- results for others


def publishable_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Daily moves at the finest level where at least ten devices share a cell."""
    return disclosure.publishable_flows(_pings(spark, tables))


def balanced_mixing_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mixing between municipalities that adds up to the residents of each."""
    return balance.balanced_mixing(_pings(spark, tables))


def approx_shared_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated devices on both of any two days, from one stored summary per day."""
    return daily.shared_devices_run(_pings(spark, tables), scratch_path(spark, "summaries"))


def home_counts_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Home counts of each day as they stood after every arrival of late pings."""
    return daily.restate_home_counts_run(_pings(spark, tables), scratch_path(spark, "restated"))
