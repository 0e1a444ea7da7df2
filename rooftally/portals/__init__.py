"""Portal-specific pagination, link extraction and listing page parsing rules.

To support another portal, write a module that defines a `Portal` and add it to `PORTALS`.
"""

from rooftally.portals import bamboo, lotus, mango, palm, reed

PORTALS = (lotus.PORTAL, bamboo.PORTAL, mango.PORTAL, palm.PORTAL, reed.PORTAL)
