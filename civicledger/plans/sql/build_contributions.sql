-- include: _published
SELECT * FROM contributions
