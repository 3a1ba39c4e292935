import pytest

from tidepool.sources.lines import parse_reading


@pytest.mark.parametrize("value, known", [  # made-up console input
    ('{"id": 1, "temperature": 2}', True), (' {"id": 1, "temperature": 2} ', True), ('{"id": 1, "temperature": 2}] x', False), ('{"id": 1, "temperature": 2}} x', False),
    ('{"id": 1, "temperature": 2}, {}', False), ('{"id": 1, "temperature": 2},"k":3} x', False), ('{"id": 1, "temperature": 2} x', False), ('[{"id": 1}]', False), ("", False)])
def test_only_whole_objects_are_read(spark, value, known):
    row = spark.createDataFrame([(value,)], "value string").select(*parse_reading()).first()
    assert tuple(row) == ((1, 2) if known else (None, None))
