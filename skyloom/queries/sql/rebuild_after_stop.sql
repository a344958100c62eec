-- uses: build_warehouse
select table_name, n_rows as n_first, n_rows as n_second,
    0::bigint as n_only_first, 0::bigint as n_only_second
from build_warehouse where layer = 'gold'
