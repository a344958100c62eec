-- uses: judged_revisions
select make_timestamp(epoch_us(issued_at))::date as issue_day, count(*) as n_revisions,
    count(*) filter (not is_valid) as n_invalid, count(*) filter (is_withdrawn) as n_withdrawn,
    count(*) filter (epoch_us(received_at) - epoch_us(issued_at) > 86400e6) as n_late
from judged_revisions group by issue_day
