SELECT unnest(['view-event', 'banner-event', 'search-event', 'basket-event', 'purchase-event']) AS name
