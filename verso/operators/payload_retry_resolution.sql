-- Attempts, failures, final status and first success of every downloaded URL.
with p as (select distinct * from data_payloads)
select url, count(*) as attempts,
  count(*) filter (where http_status not between 200 and 299) as failures,
  min(fetched_at) as first_at, max(fetched_at) as last_at,
  arg_max(http_status, fetched_at) as final_status,
  bool_or(http_status between 200 and 299) as succeeded,
  min(fetched_at) filter (where http_status between 200 and 299) as first_success_at,
  count(distinct content) filter (where http_status between 200 and 299) as distinct_contents
from p group by url
