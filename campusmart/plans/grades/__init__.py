"""Row-level grade and enrolment jobs: grade recomputation and incrementally loaded tables."""
