-- Commits, distinct author emails, file changes and deletes per repository and day.
with c as (select distinct * from commits), f as (select distinct * from file_changes),
per as (select commit_sha, count(*) as changes, count(*) filter (where blob_sha is null) as deletes from f group by commit_sha)
select c.repo, cast(c.committer.date as date) as day, count(*) as commits,
  count(distinct lower(c.author.email)) as authors,
  coalesce(sum(per.changes), 0) as changes, coalesce(sum(per.deletes), 0) as deletes
from c left join per using (commit_sha) group by c.repo, cast(c.committer.date as date)
