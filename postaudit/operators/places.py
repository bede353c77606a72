"""Where postings are: the nearest known city to a position, and areas in which a category's ads gather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.functions.columns import COUNTRY_NAME, city_of, pct, round_half_up
from postaudit.operators.market import EARTH_KM
from postaudit.operators.quantiles import order_statistics
from postaudit.session import new_output_dir
from postaudit.sources import landing

#: Width of the first search cells in earth radii, about 50 km, and by how much they grow.
FIRST_CELL = 0.008
GROWTH = 4


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def _distance_km(lat: Column, lon: Column, lat0: Column, lon0: Column) -> Column:
    lat, lon, lat0, lon0 = map(F.radians, (lat, lon, lat0, lon0))
    half = F.sin((lat - lat0) / 2) ** 2 + F.cos(lat) * F.cos(lat0) * F.sin((lon - lon0) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(width: float) -> list[Column]:
    """Cube of the given width that holds a position, seen as a point in space; so the date line and the poles are no edges."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """``(latitude, longitude, place, km)``: the nearest of ``places(place, latitude, longitude)`` to each distinct position.

    Ties go to the smallest name. A position meets the places of its own cell and the
    26 around it. If none is nearer than a cell is wide, another one further off may be
    the nearest, so the position tries again among wider cells. The last ones are wider
    than the earth, so every position finds its place, unless there are none.
    """
    spark = points.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = new_output_dir(spark, "nearest_place")
        df.write.parquet(path)
        return spark.read.parquet(path)

    places = written(places)
    left = written(points.select("latitude", "longitude").distinct())
    found = []
    width = FIRST_CELL
    near = lambda axis: F.explode(F.sequence(F.col(f"{axis}0") - 1, F.col(f"{axis}0") + 1)).alias(axis)
    while not (left.isEmpty() or places.isEmpty()):
        x, y, z = _cell(width)
        homes = places.select("place", F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0"), x.alias("x"), y.alias("y"), z.alias("z"))
        asking = left.select("latitude", "longitude", x.alias("x0"), y.alias("y0"), z.alias("z0"))
        for axis in "xyz":
            asking = asking.select("*", near(axis))
        km = _distance_km(F.col("latitude"), F.col("longitude"), F.col("lat0"), F.col("lon0"))
        met = asking.join(homes, ["x", "y", "z"]).groupBy("latitude", "longitude").agg(F.min(F.struct(km.alias("km"), "place")).alias("best"))
        # A straight line of one width through the earth is never longer than the way over ground.
        sure = F.lit(True) if width > 2 else F.col("best.km") <= width * EARTH_KM
        found.append(written(met.where(sure).select("latitude", "longitude", "best.place", "best.km")))
        left = written(left.join(found[-1], ["latitude", "longitude"], "left_anti"))
        width *= GROWTH
    out = spark.createDataFrame([], "latitude double, longitude double, place string, km double")
    for part in found:
        out = out.unionAll(part)
    return out


def place_from_coordinates(df: DataFrame, within_km: float = 50.0, country: str = COUNTRY_NAME) -> DataFrame:
    """Nearest known city of postings that have coordinates but name only the country or no place.

    Cities are known from postings with a city, a comma and a position; a city's centre
    is the median of their coordinates. Beyond ``within_km`` the distance stays and the
    city is null.
    """
    located = df.where(has_position())
    named = located.where(F.col("location_name").contains(",")).select(F.lower(city_of()).alias("place"), "latitude", "longitude").where("place <> ''")
    centre = [order_statistics(named, ["place"], c, linear={c: 0.5}).drop("n") for c in ("latitude", "longitude")]
    vague = F.col("location_name").isNull() | (F.col("location_name") == country)
    # Adding zero turns -0.0 into 0.0, which is the same place.
    asked = located.where(vague).select("id", *[(F.col(c) + 0.0).alias(c) for c in ("latitude", "longitude")]).distinct()
    nearest = nearest_place(asked, centre[0].join(centre[1], "place"))
    return asked.join(nearest, ["latitude", "longitude"], "left").select(
        "id", "latitude", "longitude", F.when(F.col("km") <= within_km, F.col("place")).alias("city"), round_half_up("km", 1).alias("distance_km")
    )


def area_ads(page_files: DataFrame) -> DataFrame:
    """Distinct ``(search_category, id, area)`` of the landed records that can be loaded; ``area`` lists names from the country down."""
    rows = landing.flatten(landing.records(landing.accepted_documents(page_files)), keep=("rec",))
    area = F.try_variant_get("rec", "$.location.area", "array<string>")
    return rows.where("not missing_id and not bad_created").select("search_category", "id", area.alias("area")).where(F.size("area") > 0).distinct()


def area_hotspots(ads: DataFrame, share_pct: int = 5) -> DataFrame:
    """Areas with at least ``share_pct`` percent of their category's ads, not counting ads of hotspots inside them.

    Works upwards from the longest area lists. Each level hands only what lies in no
    hotspot on to the level above, as counts per area.
    """
    path = new_output_dir(ads.sparkSession, "area_ads")
    ads.groupBy("search_category", "area").agg(F.count("*").alias("ads")).write.parquet(path)
    counts = ads.sparkSession.read.parquet(path)
    whole = counts.groupBy("search_category").agg(F.sum("ads").alias("whole"))
    levels = counts.agg(F.max(F.size("area"))).first()[0] or 0
    cut = lambda area, level: F.slice(area, 1, level).alias("area")
    keys = ["search_category", "area"]
    out = ads.sparkSession.createDataFrame([], "search_category string, area string, level int, ads long, own_ads long, pct_own double")
    free = counts.limit(0)
    for level in range(levels, 0, -1):
        rows = free.select("search_category", cut(F.col("area"), level), "ads").unionAll(counts.where(F.size("area") == level))
        own = rows.groupBy(*keys).agg(F.sum("ads").alias("own_ads")).join(whole, "search_category")
        hot = F.col("own_ads") * 100 >= F.col("whole") * share_pct
        inside = counts.where(F.size("area") >= level).groupBy("search_category", cut(F.col("area"), level)).agg(F.sum("ads").alias("ads"))
        out = out.unionAll(own.where(hot).join(inside, keys).select(
            "search_category", F.array_join("area", " > ", "").alias("area"), F.lit(level).alias("level"), "ads", "own_ads", pct("own_ads", "whole").alias("pct_own")
        ))
        free = own.where(~hot).select(*keys, F.col("own_ads").alias("ads"))
    return out
