"""Client-log jobs against their reference SQL."""

import pytest

from newsframe.plans import clients as c
from tests.compare import assert_same

CASES = [
    (c.parse_client_logs, c.PARSED_CLIENT_SQL),
    (c.client_reads_rows, c.CLIENT_READS_SQL),
    (c.device_read_lists, c.DEVICE_READ_LISTS_SQL),
    (c.device_type_sets, c.DEVICE_TYPE_SETS_SQL),
    (c.device_region_lookup, c.DEVICE_REGION_SQL),
    (c.device_subnet_counts, c.DEVICE_SUBNET_SQL),
    (c.client_log_json_paths, c.JSON_PATHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, sf):
    from tests.conftest import data_dir

    d = data_dir(sf)
    assert_same(job(spark, d), sql, d)
