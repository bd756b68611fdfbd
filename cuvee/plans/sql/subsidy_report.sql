-- equals: subsidy_summary
