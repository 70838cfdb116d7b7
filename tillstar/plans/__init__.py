"""DataFrame plans: the warehouse build, the reports and the audits."""
