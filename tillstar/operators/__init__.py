"""DataFrame operators shared by the warehouse build, the reports and the audits."""
