-- uses: resolve_proper_names
with held as (
    select 'star_names.proper_name' as rule_name, proper_name as key_text from star_names
    union all select 'resolved.hr', hr::text from resolve_proper_names
    union all select 'bright_stars.hr', hr::text from bright_stars
    union all select 'bright_stars.hd', hd::text from bright_stars
    union all select 'crosswalk.hip', hip::text from crosswalk
    union all select 'book_entries.key', concat_ws('|', constellation, member_type, seq)
    from book_entries
    union all select 'placements.key',
        concat_ws('|', baily, coalesce(anchor_hr::text, '<null>'), coalesce(cluster_id, '<null>'))
    from placements
)
select rule_name, key_text, count(*) as n,
    rule_name not in ('bright_stars.hd', 'crosswalk.hip') as is_error
from held where key_text is not null group by rule_name, key_text having count(*) > 1
