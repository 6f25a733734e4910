-- Branches, tags, commits, authors, open pull requests and last activity per repository.
with c as (select distinct * from commits), r as (select distinct * from refs), p as (select distinct * from pull_requests)
select repos.repo,
  (select count(*) from r where r.repo = repos.repo and starts_with(r.ref, 'refs/heads/')) as branches,
  (select count(*) from r where r.repo = repos.repo and starts_with(r.ref, 'refs/tags/')) as tags,
  (select count(distinct commit_sha) from c where c.repo = repos.repo) as commits,
  (select count(distinct lower(c.author.email)) from c where c.repo = repos.repo) as authors,
  (select count(*) from p where p.repo = repos.repo and p.state = 'open') as open_prs,
  (select max(c.committer.date) from c where c.repo = repos.repo) as last_commit_at,
  exists (select 1 from r where r.repo = repos.repo and r.ref = 'refs/heads/' || repos.default_branch) as default_exists
from (select distinct * from repos) repos
