"""Jobs for user profiles, account plans and relationships between users."""
