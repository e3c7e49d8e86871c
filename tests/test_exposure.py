import math

from tests.compare import assert_rows_equal
from tests.model.book import find_containing_areas, group_by, total_value
from tests.model.graph import find_adjacent_groups
from zonetag.plans import exposure


def find_contained_points(points, layer):
    pois_by_area = {area: [] for area in layer}
    for poi, areas in find_containing_areas(points, layer).items():
        for area in areas:
            pois_by_area[area].append(poi)
    return pois_by_area


def test_exposure_by_label(spark, book):
    groups = (
        {(0, None, None): book.points}
        | group_by(book.points, lambda poi: (1, book.tag(poi), None))
        | group_by(book.points, lambda poi: (2, book.tag(poi), poi.occupancy))
    )
    expected = [(*key, len(pois), total_value(pois)) for key, pois in groups.items()]
    assert_rows_equal(exposure.exposure_by_label(spark, book.folder), expected)


def test_exposure_by_boundary(spark, book):
    expected = []
    for area, pois in find_contained_points(book.points, book.areas).items():
        accounts = {poi.account_id for poi in pois} - {None}
        max_value = max({poi.insured_value for poi in pois} - {None}, default=None)
        totals = (len(pois), len(accounts), total_value(pois), max_value)
        expected.append((area.boundary_id, area.label, *totals))
    assert_rows_equal(exposure.exposure_by_boundary(spark, book.folder), expected)


def test_account_risk_profile(spark, book):
    expected = []
    for account_id, pois in group_by(book.points, lambda poi: poi.account_id).items():
        ratings = {
            poi: book.classes[book.tag(poi)]
            for poi in pois
            if book.tag(poi) in book.classes
        }
        high_risk_value = total_value(
            poi for poi, rating in ratings.items() if rating.severity >= 4
        )
        annual_loss = math.fsum(
            poi.value * rating.annual_rate for poi, rating in ratings.items()
        )
        expected.append(
            (
                account_id,
                len(pois),
                len(ratings),
                total_value(pois),
                high_risk_value,
                annual_loss,
            )
        )
    assert_rows_equal(
        exposure.account_risk_profile(spark, book.folder), expected, near=1e-6
    )


def test_top_exposed_per_district(spark, book):
    max_severity = {
        p: max((book.severity(a) or 0 for a in book.around[p]), default=0)
        for p in book.points
    }
    high_risk_pois = [
        poi
        for poi in book.points
        if max_severity[poi] >= 4 and poi.insured_value is not None
    ]
    assert_rows_equal(
        exposure.top_exposed_per_district(spark, book.folder),
        [
            (district.district_id, rank, poi.poi_id, poi.value, max_severity[poi])
            for district, pois in find_contained_points(
                high_risk_pois, book.districts
            ).items()
            for rank, poi in enumerate(
                sorted(pois, key=lambda p: (-p.value, p.poi_id))[:3], 1
            )
        ],
    )


def test_exposure_tile_pyramid(spark, book):
    tile_poi_pairs = [
        ((zoom, *(math.floor(coord / (500 * 2**zoom)) for coord in poi.xy)), poi)
        for zoom in range(7)
        for poi in book.points
    ]
    expected = []
    for tile, pairs in group_by(tile_poi_pairs, lambda pair: pair[0]).items():
        pois = [poi for _, poi in pairs]
        covered_pois = [poi for poi in pois if book.around[poi]]
        expected.append(
            (
                *tile,
                len(pois),
                len(covered_pois),
                total_value(pois),
                total_value(covered_pois),
            )
        )
    assert_rows_equal(exposure.exposure_tile_pyramid(spark, book.folder), expected)


def test_fire_exposure_growth(spark, book):
    pois_by_perimeter = find_contained_points(book.points, book.outlines)
    expected = []
    for fire_id, perimeters in group_by(
        book.outlines, lambda perimeter: perimeter.fire_id
    ).items():
        exposed_pois = set()
        for sequence_no, perimeter in enumerate(
            sorted(perimeters, key=lambda row: row.observed_at), 1
        ):
            new_pois = set(pois_by_perimeter[perimeter]) - exposed_pois
            exposed_pois |= new_pois
            totals = (
                len(pois_by_perimeter[perimeter]),
                len(new_pois),
                len(exposed_pois),
                total_value(exposed_pois),
            )
            expected.append((perimeter.perimeter_id, fire_id, sequence_no, *totals))
    assert_rows_equal(exposure.fire_exposure_growth(spark, book.folder), expected)


def test_high_risk_regions(spark, book):
    pois_by_area = find_contained_points(book.points, book.high_risk_areas)
    expected = []
    for region in find_adjacent_groups(book.high_risk_areas):
        pois = {poi for area in region for poi in pois_by_area[area]}
        totals = (region[0].boundary_id, len(region), len(pois), total_value(pois))
        expected += [(area.boundary_id, *totals) for area in region]
    assert_rows_equal(exposure.high_risk_regions(spark, book.folder), expected)
