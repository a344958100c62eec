-- uses: judged_revisions
with states as (
    select hip, revision_id, issued_at,
        if(is_withdrawn, null, struct_pack(
            ra_deg, dec_deg, plx_mas, pm_ra_mas_yr, pm_de_mas_yr, vmag, b_v, hd)) as state
    from judged_revisions
    where is_valid
    qualify revision_id = max(revision_id) over (partition by hip, issued_at)
    union all
    select hip, null, null,
        struct_pack(ra_deg, dec_deg, plx_mas, pm_ra_mas_yr, pm_de_mas_yr, vmag, b_v, hd)
    from astrometry
), changes as (
    select * from states
    qualify state is distinct from lag(state) over (partition by hip order by issued_at nulls first)
)
select hip, count(state) over star as version_no, revision_id, issued_at::timestamptz as valid_from,
    (lead(issued_at) over star)::timestamptz as valid_to, state.*
from changes
window star as (partition by hip order by issued_at nulls first)
qualify state is not null
