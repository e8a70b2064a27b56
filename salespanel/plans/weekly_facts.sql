SELECT * FROM weekly_facts
