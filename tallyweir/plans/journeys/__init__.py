"""Jobs that analyze user journeys from time-ordered events."""
