-- include: _periodic
SELECT * FROM periodic
