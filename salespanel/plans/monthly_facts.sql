SELECT * FROM monthly_facts
