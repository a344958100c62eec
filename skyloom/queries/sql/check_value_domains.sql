with positions (table_name, row_key, suffix, ra, de) as (
    select 'bright_stars', hr::text, '_j2000', ra_deg_j2000, dec_deg_j2000
    from bright_stars where not is_ghost
    union all
    select 'astrometry', hip::text, '', ra_deg, dec_deg from astrometry where ra_deg is not null
    union all
    select 'star_clusters', cluster_id, '_j2000', ra_deg_j2000, dec_deg_j2000 from star_clusters
), ranges (table_name, column_name, row_key, is_sound) as (
    select table_name, 'ra_deg' || suffix, row_key, ra >= 0 and ra < 360 from positions
    union all
    select table_name, 'dec_deg' || suffix, row_key, de between -90 and 90 from positions
    union all
    select 'bright_stars', 'vmag', hr::text, vmag between -2 and 14
    from bright_stars where not is_ghost
)
select table_name, column_name, row_key, if(is_sound is null, 'missing', 'out_of_range') as problem
from ranges where is_sound is not true
union all
select 'crosswalk', 'id_quality', baily::text, 'not_accepted'
from crosswalk where id_quality not between 1 and 6
union all
select 'book_entries', 'member_type', baily::text, 'not_accepted'
from book_entries where member_type not in ('figure', 'unformed')
