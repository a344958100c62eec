select pin_id, p.hip, p.baily, other_baily, a.hip as found_hip, b.hip as other_found_hip
from pinned_facts p
left join crosswalk a on a.baily = p.baily
left join crosswalk b on b.baily = p.other_baily
where kind = 'shared'
    and (p.hip is null or a.hip is distinct from p.hip or b.hip is distinct from p.hip)
