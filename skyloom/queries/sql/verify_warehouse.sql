-- uses: check_unique_keys check_required_values check_value_domains
-- uses: check_pinned_counts reconcile_key_sets check_stroke_rules
-- uses: check_placements_resolve check_unplaced_pins check_naming_pins
with counts (test_name, n_failures) as (
    select 'check_unique_keys', count(*) from check_unique_keys where is_error
    union all select 'check_required_values', count(*) from check_required_values
    union all select 'check_value_domains', count(*) from check_value_domains
    union all select 'check_pinned_counts', count(*) from check_pinned_counts where not passed
    union all select 'reconcile_key_sets', count(*) from reconcile_key_sets
    union all select 'check_stroke_rules', count(*) from check_stroke_rules
    union all select 'check_placements_resolve', count(*) from check_placements_resolve
    union all select 'check_unplaced_pins', count(*) from check_unplaced_pins
    union all select 'check_naming_pins', count(*) from check_naming_pins
)
select *, if(n_failures = 0, 'pass', 'fail') as status from counts
