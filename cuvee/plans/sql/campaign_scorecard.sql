-- equals: goal_attainment
