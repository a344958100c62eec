-- uses: name_candidates
select * from name_candidates qualify route = min(route) over (partition by proper_name)
