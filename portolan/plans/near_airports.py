"""Arrivals by the large airport nearest to their port of entry, each counted once."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.plans.airports import airports_table
from portolan.plans.fact import LARGE_AIRPORT
from portolan.plans.journeys import TOWN_AND_STATE, comparable
from portolan.sources.tables import computed

# Widths of the cells that the space around the globe (radius 1) is cut into, one after
# the other until every place has a neighbour: about 300 km, 1,600 km, and everything.
CELL_WIDTHS = (0.05, 0.25, 2.0)


def usable_airports(airport_listing: DataFrame) -> DataFrame:
    """The airports table without airports whose position is incomplete or off the globe."""
    return airports_table(airport_listing.filter(F.col("coordinates").contains(","))).filter(
        F.col("x_coordinate").between(-180, 180) & F.col("y_coordinate").between(-90, 90))


def port_positions(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Each port (``code``, ``label``) at the mean position of its town's airports, or else of its state's."""
    part = lambda i: comparable(F.regexp_extract("label", TOWN_AND_STATE, i))
    places = ports.select(F.col("code").alias("city_code"), part(1).alias("town"), part(2).alias("state"))
    located = airports.select(comparable(F.col("municipality")).alias("town"), comparable(F.col("state_code")).alias("state"), "x_coordinate", "y_coordinate")
    mean = [F.avg("x_coordinate").alias("x"), F.avg("y_coordinate").alias("y")]
    by_town = located.filter(F.col("town").isNotNull()).groupBy("town", "state").agg(*mean)
    by_state = located.groupBy(F.col("state").alias("in_state")).agg(F.avg("x_coordinate").alias("state_x"), F.avg("y_coordinate").alias("state_y"))
    return (places.join(by_town, ["town", "state"], "left").join(by_state, F.col("state") == F.col("in_state"), "left")
            .select("city_code", F.coalesce("x", "state_x").alias("x"), F.coalesce("y", "state_y").alias("y")).filter(F.col("x").isNotNull()))


def _in_space(x: str, y: str) -> Column:
    """A position in degrees as a point on the globe, so that straight distances rank like great-circle ones."""
    east, north = F.radians(x), F.radians(y)
    return F.array(F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))


def nearest(places: DataFrame, sites: DataFrame, widths: tuple[float, ...] = CELL_WIDTHS) -> DataFrame:
    """The nearest of ``sites`` (``ident``, ``x``, ``y``) for each of ``places`` (``city_code``, ``x``, ``y``), ties by ident.

    Both are cut into cells, and a place meets the sites of its own and adjacent cells
    only. What it finds within one cell's width is the nearest of all; places that find
    nothing so near go on to wider cells, of which the widest reach around the globe.
    """
    cell = lambda width, shift=(0, 0, 0): F.array(*[(F.floor(F.col("at")[i] / width) + shift[i]).cast("int") for i in range(3)])
    left, found = places.select("city_code", _in_space("x", "y").alias("at")), None
    targets = sites.select("ident", _in_space("x", "y").alias("site"))
    for width in widths:
        around = F.array(*[cell(width, shift) for shift in product((-1, 0, 1), repeat=3)])
        housed = targets.withColumn("cell", F.array(*[F.floor(F.col("site")[i] / width).cast("int") for i in range(3)]))
        gap = sum((F.pow(F.col("at")[i] - F.col("site")[i], F.lit(2)) for i in range(3)), F.lit(0.0))
        met = (left.withColumn("cell", F.explode(around)).join(housed, "cell").groupBy("city_code").agg(F.min(F.struct(gap.alias("gap"), "ident")).alias("best"))
               .filter((F.sqrt("best.gap") <= width) | F.lit(width >= 2)).select("city_code", "best.ident"))
        met = computed(met)
        found = met if found is None else found.unionByName(met)
        left = left.join(met, "city_code", "left_anti")
        if left.isEmpty():
            break
    return found


def airport_arrivals_fact(arrivals: DataFrame, ports: DataFrame, airport_listing: DataFrame) -> DataFrame:
    """Arrivals per month, origin, state and large airport near the port of entry.

    ``ports`` has ``code`` and ``label``. Arrivals at ports that cannot be located are
    listed by port instead, so the numbers add up to all arrivals.
    """
    airports = computed(usable_airports(airport_listing))
    large = airports.filter(F.col("type") == F.lit(LARGE_AIRPORT)).select("ident", F.col("name").alias("airport_name"), F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    hubs = nearest(computed(port_positions(ports, airports)), large).join(large.select("ident", "airport_name"), "ident")
    keys = ["year", "month", "origin_country", "state_code"]
    # Counted by port first, so that few rows meet the airports.
    counts = arrivals.groupBy(*keys, "city_code").agg(F.count(F.lit(1)).alias("arrivals"))
    return (counts.join(hubs, "city_code", "left")
            .groupBy(*keys, "ident", "airport_name", F.when(F.col("ident").isNull(), F.col("city_code")).alias("unlocated_port"))
            .agg(F.sum("arrivals").alias("arrivals")))
